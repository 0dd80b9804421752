"""Quality grades of documents, learned from rated ones by ordinal regression.

``labels`` rates some documents from 0 (worst) upwards. Every document gets
its expected grade and the chance that its grade is the best one; documents
are selected when that chance is at least ``least_chance``.

Defined results: a text that is null or has no words scores by the thresholds
alone; ratings that are null or name no document are ignored; with no rating
at all every chance is one half; repeated rows get equal grades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.cumulative_link import grade_documents


def grade_quality(docs: DataFrame, ratings: DataFrame, least_chance: float = 0.3) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every document row."""
    graded, levels = grade_documents(docs, ratings, ["doc_id"])
    tail = F.get("above", F.lit(levels - 1))
    return graded.select("doc_id", F.col("expected").alias("expected_grade"), tail.alias("tail_probability"),
                         (tail >= least_chance).alias("kept"))


def quality_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade every document of a table folder from the ratings in its ``labels`` table."""
    base = base_dir.rstrip("/")
    ratings = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return grade_quality(spark.read.parquet(f"{base}/documents.parquet"), ratings)
