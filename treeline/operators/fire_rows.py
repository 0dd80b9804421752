"""Fire-row hygiene: validity, exact duplicates, id conflicts and arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.functions.timefmt import acquired_at, micros_between
from treeline.operators.quantiles import exact_quantiles
from treeline.sources.sinks import materialize_year

LATE_HOURS = 168.0


def with_validity(fires: DataFrame) -> DataFrame:
    """Add ``valid``: both coordinates present and within [-90, 90] x [-180, 180]."""
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return fires.withColumn("valid", F.coalesce(ok, F.lit(False)))


def store_fire_rows(fires: DataFrame, path: str) -> DataFrame:
    """Store fire rows with their validity by year, and the unusable ones again in a quarantine table beside them."""
    checked = with_validity(fires)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{path}/quarantine")
    return materialize_year(checked, f"{path}/rows").select(*checked.columns)


def dedupe_fire_rows(fires: DataFrame) -> DataFrame:
    """One row per distinct fire row; NULLs equal, floats compared as stored."""
    return fires.distinct()


def removed_duplicates_per_year(fires: DataFrame) -> DataFrame:
    """Rows per year and how many of them :func:`dedupe_fire_rows` removes as repeats."""
    versions = fires.groupBy(*fires.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("year").agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("removed"))


def fire_index_conflicts(fires: DataFrame) -> DataFrame:
    """Ids labelling two or more different rows in one year: distinct versions and total rows.

    Rows are first collapsed to distinct versions with a count (one shuffle
    on the whole row), then versions are counted per id on the collapsed
    table, which is already partitioned finely.
    """
    versions = fires.groupBy(*fires.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("year", "index").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
    return per_id.where(F.col("versions") >= 2).select("year", "index", "versions", F.col("rows").cast("long"))


def fire_acquisition_times(fires: DataFrame) -> DataFrame:
    """Acquisition timestamp, arrival delay in seconds, and whether the row is filed under another year."""
    acq = acquired_at()
    f = fires.withColumn("acquired_at", acq)
    delay = F.floor(micros_between(F.col("loaded_at"), F.col("acquired_at")) / F.lit(1_000_000))
    return f.select("year", "index", "acquired_at", delay.cast("long").alias("delay_seconds"),
                    (F.year("acquired_at") != F.col("year")).alias("misfiled"))


def fire_arrival_latency(fires: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    """Per year: rows, late rows, exact median and 99th-percentile delay, and the largest delay (hours)."""
    hours = micros_between(F.col("loaded_at"), acquired_at()) / F.lit(3_600_000_000.0)
    d = fires.select("year", hours.alias("delay"))
    summary = d.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("delay") > late_hours).alias("late_rows"),
        F.max("delay").alias("max_hours"))
    q = exact_quantiles(d, "year", "delay", [0.5, 0.99]).groupBy("year").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median_hours"),
        F.max(F.when(F.col("p") == 0.99, F.col("q"))).alias("p99_hours"))
    out = summary.join(q, "year", "left")
    return out.select("year", "rows", "late_rows", "median_hours", "p99_hours", "max_hours")


def approx_distinct_fire_cells(fires: DataFrame, cells_per_degree: int = 100, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct 0.01-degree cells with fires (HyperLogLog++), and exact fire counts, per year.

    A cell is ``(floor(longitude * 100), floor(latitude * 100))``.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    f = fires.where(ok)
    cell = F.floor(lon * cells_per_degree) * F.lit(1_000_000) + F.floor(lat * cells_per_degree)
    return f.groupBy("year").agg(F.approx_count_distinct(cell, rsd).alias("cells"),
                                 F.count(F.lit(1)).alias("fires"))


def frequent_fire_cells(fires: DataFrame, cells_per_degree: int = 10, support: float = 0.001) -> DataFrame:
    """Cells ``(floor(lon * 10), floor(lat * 10))`` holding at least ``support`` of a year's fires.

    Counting per cell uses partial aggregation, so the shuffle carries at
    most one row per (cell, task); the per-year total is a second tiny
    aggregate. Exact counts meet any under-count allowance.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    f = fires.where(ok)
    cells = f.groupBy("year", F.floor(lon * cells_per_degree).cast("int").alias("cell_x"),
                      F.floor(lat * cells_per_degree).cast("int").alias("cell_y")).agg(F.count(F.lit(1)).alias("fires"))
    totals = f.groupBy("year").agg(F.count(F.lit(1)).alias("_n"))
    out = cells.join(F.broadcast(totals), "year")
    return out.where(F.col("fires") >= F.lit(support) * F.col("_n")).select("year", "cell_x", "cell_y", "fires")


def rolling_weekly_fires(fires: DataFrame, code_col) -> DataFrame:
    """Fires per (code, acquisition day) and the seven-day sum ending that day.

    ``code_col`` is the code expression; rows whose code is NULL are dropped
    by the caller's filter. Days are counted first; the range window runs on
    that small table.
    """
    from pyspark.sql import Window

    day = F.to_date("acq_date")
    daily = fires.select(code_col.alias("code"), day.alias("day")).where(F.col("day").isNotNull()) \
                 .groupBy("code", "day").agg(F.count(F.lit(1)).alias("fires"))
    w = Window.partitionBy("code").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("code", "day", "fires", F.sum("fires").over(w).alias("fires_7d"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the oracle tests.
# ---------------------------------------------------------------------------

_ACQUIRED = """try_strptime(acq_date || ' ' || lpad(trim(acq_time), 4, '0'), '%Y-%m-%d %H%M')"""

LOAD_FIRE_FILES_SQL = """
SELECT *, coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                   AND longitude BETWEEN -180 AND 180, false) AS valid
FROM fire_detections
"""

DEDUPE_FIRE_ROWS_SQL = "SELECT DISTINCT * FROM fire_detections"

FIRE_INDEX_CONFLICTS_SQL = """
WITH versions AS (SELECT *, count(*) AS n FROM fire_detections GROUP BY ALL)
SELECT year, "index", count(*) AS versions, CAST(sum(n) AS BIGINT) AS "rows"
FROM versions GROUP BY year, "index" HAVING count(*) >= 2
"""

FIRE_ACQUISITION_TIMES_SQL = f"""
WITH t AS (SELECT *, CASE WHEN regexp_matches(acq_time, '^\\s*\\d{{1,4}}\\s*$') THEN {_ACQUIRED} END AS acquired_at
           FROM fire_detections)
SELECT year, "index", acquired_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(acquired_at)) / 1000000) AS BIGINT) AS delay_seconds,
       year(acquired_at) <> year AS misfiled
FROM t
"""

FIRE_ARRIVAL_LATENCY_SQL = f"""
WITH t AS (
  SELECT year, (epoch_us(loaded_at) - epoch_us(CASE WHEN regexp_matches(acq_time, '^\\s*\\d{{1,4}}\\s*$')
                                                   THEN {_ACQUIRED} END)) / 3600000000.0 AS delay
  FROM fire_detections
),
ranked AS (
  SELECT year, delay, row_number() OVER (PARTITION BY year ORDER BY delay) AS r,
         count(delay) OVER (PARTITION BY year) AS n
  FROM t WHERE delay IS NOT NULL
),
q AS (
  SELECT year, min(delay) FILTER (WHERE r >= greatest(ceil(0.5 * n), 1)) AS median_hours,
         min(delay) FILTER (WHERE r >= greatest(ceil(0.99 * n), 1)) AS p99_hours
  FROM ranked GROUP BY year
)
SELECT s.year, s."rows", s.late_rows, q.median_hours, q.p99_hours, s.max_hours
FROM (SELECT year, count(*) AS "rows", count(*) FILTER (WHERE delay > 168) AS late_rows, max(delay) AS max_hours
      FROM t GROUP BY year) s LEFT JOIN q ON s.year = q.year
"""

FREQUENT_FIRE_CELLS_SQL = """
WITH f AS (
  SELECT year, CAST(floor(longitude * 10) AS INTEGER) AS cell_x, CAST(floor(latitude * 10) AS INTEGER) AS cell_y
  FROM fire_detections
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
    AND longitude BETWEEN -180 AND 180
),
c AS (SELECT year, cell_x, cell_y, count(*) AS fires FROM f GROUP BY ALL),
n AS (SELECT year, count(*) AS n FROM f GROUP BY year)
SELECT c.year, c.cell_x, c.cell_y, c.fires FROM c JOIN n ON c.year = n.year WHERE c.fires >= 0.001 * n.n
"""

ROLLING_WEEKLY_FIRES_SQL = """
WITH d AS (
  SELECT CASE WHEN full_names = 'Namibia' THEN 'NA' ELSE country END AS code, TRY_CAST(acq_date AS DATE) AS day
  FROM fire_detections
),
daily AS (SELECT code, day, count(*) AS fires FROM d WHERE length(code) = 2 AND day IS NOT NULL GROUP BY ALL)
SELECT code, day, fires,
       CAST(sum(fires) OVER (PARTITION BY code ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
            AS BIGINT) AS fires_7d
FROM daily
"""
