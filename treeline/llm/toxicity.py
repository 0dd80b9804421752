"""Toxicity of documents as an expected severity, learned by ordinal regression.

``labels`` gives some documents a severity from 0 (harmless) upwards. The
model shares its word weights across the ordered severities. Every document
gets its expected severity and the chance of any toxicity at all.

Defined results: a text that is null or has no words scores by the thresholds
alone; severities that are null or name no document are ignored; with no label
at all every chance is one half and nothing is flagged; repeated rows agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.cumulative_link import grade_documents


def rate_toxicity(docs: DataFrame, severities: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_severity``, ``toxic_probability`` and ``toxic`` for every document row."""
    graded, _ = grade_documents(docs, severities, ["doc_id"])
    chance = F.get("above", F.lit(0))
    return graded.select("doc_id", F.col("expected").alias("expected_severity"), chance.alias("toxic_probability"),
                         (chance > least_chance).alias("toxic"))


def toxicity_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate every document of a table folder from the severities in its ``labels`` table."""
    base = base_dir.rstrip("/")
    severities = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return rate_toxicity(spark.read.parquet(f"{base}/documents.parquet"), severities)
