"""Line de-duplication: remove three-line passages that occurred earlier in the corpus.

Every run of three consecutive lines of a document is hashed. A run that
occurs more than once anywhere keeps its first occurrence, by smallest
``doc_id`` and then position; the lines covered by any later occurrence are
removed, overlapping runs together. Where a passage repeats itself within one
document, repeats can reach into the first occurrence; its lines stay. Lines
without a word are never counted and never removed.

Only hashes and positions are shuffled to find repeats. A run shared by very
many documents is reduced to its first occurrence before the shuffle, and the
join back is an ordinary one, whose large partitions adaptive execution splits.

Defined results: a null text stays null; documents of fewer than three lines
with words are unchanged; rows equal in ``doc_id`` and text count as one
document and get the same result; all other columns pass through, but one named ``n_removed`` is replaced;
a document whose every line occurred earlier keeps its row with an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.wordexpr import bind

RUN = 3


def _lines(text: Column) -> Column:
    """Positions and contents of the lines that hold a word."""
    numbered = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("i"), x.alias("line")))
    return F.filter(numbered, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))


def _runs(docs: DataFrame) -> DataFrame:
    """One row per run of three lines: two independent hashes, document and covered line positions."""
    def hashed(lines: Column) -> Column:
        def run(x, i):
            return [x["line"], F.get(lines, i + 1)["line"], F.get(lines, i + 2)["line"]]
        return F.transform(F.slice(lines, F.lit(1), F.greatest(F.size(lines) - (RUN - 1), F.lit(0))), lambda x, i: F.struct(
            F.xxhash64(*run(x, i)).alias("h1"), F.xxhash64(F.lit(1), *run(x, i)).alias("h2"),
            i.alias("at"), F.array(x["i"], F.get(lines, i + 1)["i"], F.get(lines, i + 2)["i"]).alias("covers")))
    runs = docs.select("doc_id", F.xxhash64("text").alias("version"),
                       F.explode(bind(_lines(F.col("text")), hashed)).alias("r"))
    return runs.select("r.h1", "r.h2", F.struct("doc_id", "version", "r.at").alias("place"), "r.covers")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document with repeats: ``doc_id``, ``version`` (text hash) and the line positions to remove."""
    runs = _runs(docs)
    firsts = runs.groupBy("h1", "h2").agg(F.min(F.struct("place", "covers")).alias("f"), F.max("place").alias("last")) \
        .where(F.col("f.place") != F.col("last")).select("h1", "h2", F.col("f.place").alias("first"), F.col("f.covers").alias("first_covers"))
    later = runs.join(firsts, ["h1", "h2"]).where(F.col("place") > F.col("first"))
    same = F.col("place.doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("place.version") == F.col("first.version"))
    covered, kept = (F.flatten(F.collect_set(c)) for c in (F.col("covers"), F.when(same, F.col("first_covers"))))
    return later.groupBy("place.doc_id", "place.version").agg(F.array_except(covered, kept).alias("removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_removed`` (lines taken out)."""
    repeats = repeated_lines(docs).toDF("_repeat_doc", "_repeat_version", "_repeat_lines")
    docs = docs.drop("n_removed")
    joined = docs.join(repeats, docs["doc_id"].eqNullSafe(F.col("_repeat_doc"))
                       & (F.xxhash64(docs["text"]) == F.col("_repeat_version")), "left")

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeat_lines"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    cut = F.when(F.col("_repeat_lines").isNull(), docs["text"]).otherwise(bind(F.split(docs["text"], "\n"), rest))
    return joined.select(*[cut.alias("text") if c == "text" else docs[c] for c in docs.columns],
                         F.coalesce(F.size("_repeat_lines"), F.lit(0)).cast("long").alias("n_removed"))


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``<base_dir>/documents.parquet`` without repeated passages."""
    return drop_repeated_lines(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))
