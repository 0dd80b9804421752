"""Statistics over tree-cover pixels and forest boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.operators import raster

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _valid_pixels(scanlines: DataFrame) -> DataFrame:
    """``(year, v)`` for every tree-cover pixel in [0, 100]; codes, NaN and NULL left out."""
    rows = raster.tree_cover_scanlines(scanlines)
    return rows.select("year", F.explode(F.filter("values", lambda v: v.between(0.0, 100.0) & ~F.isnan(v))).alias("v"))


def tree_cover_quantiles(scanlines: DataFrame, probs=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of tree-cover percent per year, with the exact pixel count.

    One pass: ``percentile_approx`` keeps a mergeable Greenwald-Khanna sketch
    per year and task, so the shuffle carries one small sketch per year and
    task however many pixels a year holds. Each value is a pixel value whose
    rank is within ``n / accuracy`` of ``ceil(q * n)``.
    """
    agg = _valid_pixels(scanlines).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [float(q) for q in probs], accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"), F.col("_q").alias("value"))
    out = agg.select("year", "n", F.explode(pairs).alias("_p"))
    return out.select("year", F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), F.col("n").cast("long"))


def sampled_forest_share(scanlines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Forest share per year estimated from a Bernoulli sample of valid pixels.

    Each valid pixel is kept independently with probability ``fraction``;
    ``sampled`` is the sample size and ``share`` its forest fraction.
    """
    sample = _valid_pixels(scanlines).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("year").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.avg(F.when(F.col("v") >= raster.FOREST_THRESHOLD, 1.0).otherwise(0.0)).alias("share"))


def box_length_histogram(boxes: DataFrame) -> DataFrame:
    """Boxes and pixels per (year, power-of-two length bucket)."""
    length = F.col("col_end") - F.col("col_start")
    guess = F.pow(F.lit(2.0), F.floor(F.log2(length))).cast("int")
    # Correct any rounding of log2 so that bucket <= length < 2 * bucket.
    bucket = (F.when(guess * 2 <= length, guess * 2).when(guess > length, F.floor(guess / 2).cast("int"))
              .otherwise(guess))
    b = boxes.select("year", length.alias("len"), bucket.alias("bucket"))
    return b.groupBy("year", "bucket").agg(F.count(F.lit(1)).alias("boxes"),
                                          F.sum("len").cast("long").alias("pixels"))


# Reference SQL (DuckDB) for the oracle tests.
def _pixels_cte() -> str:
    return raster.TREE_COVER_PIXELS_CTE


BOX_LENGTH_HISTOGRAM_SQL = "WITH" + _pixels_cte() + """
SELECT year, CAST(pow(2, floor(log2(col_end - col_start))) AS INTEGER) AS bucket, count(*) AS boxes,
       CAST(sum(col_end - col_start) AS BIGINT) AS pixels
FROM boxes GROUP BY 1, 2
"""

# Per (year, pixel value): pixels below it, pixels at or below it, and the
# year's total; a quantile value is right when one of its ranks is close enough.
TREE_COVER_RANKS_SQL = """
WITH v AS (
  SELECT year, unnest(list_filter("values", lambda x: x BETWEEN 0 AND 100 AND NOT isnan(x))) AS v
  FROM tile_rows WHERE band = 'Percent_Tree_Cover'
),
h AS (SELECT year, v, count(*) AS c FROM v GROUP BY year, v)
SELECT year, v AS value,
       sum(c) OVER (PARTITION BY year ORDER BY v) - c AS below,
       sum(c) OVER (PARTITION BY year ORDER BY v) AS upto,
       sum(c) OVER (PARTITION BY year) AS n
FROM h
"""
