"""Training-corpus pipeline: rejects junk, removes repeats and benchmark text, and mixes what is left.

Each stage is a function of ``(spark, docs, base_dir)`` and works on all that
the stage before it kept. ``run`` writes every stage's result as Parquet below
``spark.checkpoint.dir`` and reads it again, so a lost executor never costs more
than the stage it was working on.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.decontaminate import contamination
from treeline.llm.line_dedup import drop_repeated_lines
from treeline.llm.near_dedup import near_duplicates
from treeline.llm.quality_rules import judge_documents
from treeline.llm.sizes import small
from treeline.llm.source_mix import TARGETS, label_domains, mix_to_targets
from treeline.session import scratch_path


def _version() -> Column:
    """Hash of the text. Ids may be missing or shared by different texts, so id and version together name a document."""
    return F.xxhash64("text").alias("version")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows that agree with one of ``rejected`` in all its columns; nulls agree with nulls."""
    keys = rejected.distinct().checkpoint()
    same = [(_version() if c == "version" else F.col(c)).eqNullSafe(F.col(f"_{c}")) for c in keys.columns]
    return docs.join(small(keys.toDF(*[f"_{c}" for c in keys.columns])), reduce(and_, same), "left_anti")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``_number``: the id, or a number made of id and text where the id is missing or shared by different texts."""
    shared = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(_version()).alias("low"), F.max(_version()).alias("high")) \
        .where(F.col("low") != F.col("high")).select(F.col("doc_id").alias("_shared")).checkpoint()
    # Made numbers start at 2^62, so that documents with an id of their own come first.
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    # Rows without an id are spread by their text: as nulls they would all meet in one task.
    return docs.join(small(shared), F.coalesce("doc_id", _version()) == F.col("_shared"), "left") \
        .withColumn("_number", F.when(F.col("doc_id").isNull() | F.col("_shared").isNotNull(), made).otherwise(F.col("doc_id"))) \
        .drop("_shared")


def reject_junk(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    # Equal texts can get different verdicts in different languages and sources.
    keyed = docs.select(F.struct("doc_id", _version(), "lang", "source").alias("doc_id"), "lang", "source", "text")
    return _without(docs, judge_documents(keyed).where(~F.col("kept")).select("doc_id.*"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of three lines that occurred earlier; ``n_chars`` follows the new text."""
    cut = drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near-duplicates, once; texts without an id of their own come last."""
    numbered = _numbered(docs)
    groups = near_duplicates(numbered.select(F.col("_number").alias("doc_id"), "text")).checkpoint()
    kept = _without(numbered, groups.where(~F.col("kept")).select(F.col("doc_id").alias("_number")))
    repeated = groups.groupBy("doc_id").count().where(F.col("count") > 1)
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["_number"])).drop("_number")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where(F.col("contaminated")).select("doc_id", "version"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the rate at which to use each document."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return mix_to_targets(docs, label_domains(labels), TARGETS)


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``<base_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
