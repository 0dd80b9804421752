"""Country forest-cover report: forest km2, total km2 and percent cover per country named in a fire file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.codes import drop_unassigned_iso, is_valid_code, repaired_code
from treeline.plans import countries

REPORT_COLUMNS = ["iso_a2", "full_name", "year", "forests_sqkm", "total_sqkm", "percentage_forest_cover"]
REPORT_YEARS = tuple(range(2003, 2019))


def label_countries(fires: DataFrame) -> DataFrame:
    """``(year, iso_a2, full_name)`` of every fire row, with Namibia's code restored to 'NA'."""
    return fires.select("year", repaired_code().alias("iso_a2"), F.col("full_names").alias("full_name"))


def distinct_countries(labelled: DataFrame) -> DataFrame:
    """Distinct labelled pairs whose code has exactly two characters, compared as stored.

    Partial aggregation makes the shuffle carry one row per distinct pair
    and task, however many fires a country has.
    """
    return labelled.where(is_valid_code(F.col("iso_a2"))).distinct()


def report_country_names(fires: DataFrame) -> DataFrame:
    """Distinct ``(year, iso_a2, full_name)`` the fire files ask the report to cover."""
    return distinct_countries(label_countries(fires))


def report_shape_rows(shapes: DataFrame) -> DataFrame:
    """Outline rows usable by the report: patched code, '-99' dropped, area measured once."""
    return drop_unassigned_iso(countries.shape_areas(shapes))


def join_country_areas(names: DataFrame, shape_rows: DataFrame, forest: DataFrame) -> DataFrame:
    """Two left joins from the report names: outline rows by code, then forest area by (year, code).

    A name pair meets every outline row of its code, so a code with two
    outline rows gives two report rows. All three inputs are small aggregates;
    ``forest`` is one row per (year, code).
    ``_matched`` marks pairs that met an outline row.
    """
    totals = shape_rows.select("iso_a2", "total_sqkm", F.lit(True).alias("_matched"))
    rows = names.join(totals, "iso_a2", "left")
    return rows.join(forest.select("year", "iso_a2", "forests_sqkm"), ["year", "iso_a2"], "left")


def split_unmatched(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of :func:`join_country_areas` that met an outline row, and the names that met none."""
    matched = joined.where(F.col("_matched").isNotNull()).drop("_matched")
    unmatched = joined.where(F.col("_matched").isNull()).select("year", "iso_a2", "full_name")
    return matched, unmatched


def unmatched_report_names(names: DataFrame, shape_rows: DataFrame) -> DataFrame:
    """Report names whose code matches no outline row; the report drops them."""
    codes = shape_rows.select("iso_a2").distinct()
    return names.join(codes, "iso_a2", "left_anti").select("year", "iso_a2", "full_name")


def fill_missing_forest(df: DataFrame) -> DataFrame:
    """A country with no forest row has 0 km^2 of forest."""
    return df.withColumn("forests_sqkm", F.coalesce(F.col("forests_sqkm"), F.lit(0.0)))


def percentage_forest_cover(df: DataFrame) -> DataFrame:
    """``100 * forests_sqkm / total_sqkm``, neither rounded nor capped; NULL for a zero total."""
    pct = F.when(F.col("total_sqkm") != 0, F.lit(100.0) * F.col("forests_sqkm") / F.col("total_sqkm"))
    return df.withColumn("percentage_forest_cover", pct)


def assemble_report(names: DataFrame, shape_rows: DataFrame, forest: DataFrame) -> DataFrame:
    """Join names to outline rows and corrected forest areas; compute percent cover.

    One row per (name pair, matching outline row); ``forests_sqkm`` is per
    code (all outline rows of the code together), 0 when absent;
    ``total_sqkm`` is the row's own area. Names without an outline row are
    dropped (see :func:`unmatched_report_names`). All three inputs are small
    aggregates, so the joins are cheap.
    """
    matched, _ = split_unmatched(join_country_areas(names, shape_rows, forest))
    return percentage_forest_cover(fill_missing_forest(matched)).select(*REPORT_COLUMNS)


def sort_report(report: DataFrame) -> DataFrame:
    return report.orderBy("year", "iso_a2", "full_name")


def forest_cover_by_year(fires: DataFrame, boxes: DataFrame, shapes: DataFrame, pieces: DataFrame,
                         years: Iterable[int] = REPORT_YEARS) -> DataFrame:
    """The report for every requested year as one plan.

    Years are independent (names, boxes and halving per year); outline areas
    and pieces are computed once and shared. The year filter reaches both
    Parquet scans as a pushed-down predicate.
    """
    years = [int(y) for y in years]
    names = report_country_names(fires.where(F.col("year").isin(years)))
    forest = countries.corrected_forest_areas(pieces, boxes.where(F.col("year").isin(years)))
    return sort_report(assemble_report(names, report_shape_rows(shapes), forest))


def forest_cover_report(fires: DataFrame, boxes: DataFrame, shapes: DataFrame, pieces: DataFrame,
                        year: int) -> DataFrame:
    """The report for one year."""
    return forest_cover_by_year(fires, boxes, shapes, pieces, [year])


def _delimited(columns: list[str]) -> Column:
    """One record of the report files: a field is quoted only where it must be, and null is an empty field."""
    def field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)
    return F.concat_ws(",", *[field(c) for c in columns])


def write_report_files(report: DataFrame, unmatched: DataFrame, years: DataFrame, path: str) -> None:
    """Write ``<path>/year=<y>/file=report`` and ``file=unmatched`` for each of ``years``, replacing those years' files.

    Each holds a header and then its records by code, name and area. A file is
    put together as one row: a year has as many records as country names.
    """
    order = ["iso_a2", "full_name", "total_sqkm"]
    names = unmatched.withColumn("total_sqkm", F.lit(None).cast("double"))
    parts = []
    for file, rows, columns in (("report", report, REPORT_COLUMNS), ("unmatched", names, REPORT_COLUMNS[:3])):
        records = rows.groupBy("year").agg(
            F.sort_array(F.collect_list(F.struct(*order, _delimited(columns).alias("text"))))["text"].alias("records"))
        header = F.array(F.lit(",".join(columns)))
        body = F.coalesce("records", F.array().cast("array<string>"))
        parts.append(years.select("year").distinct().join(records, "year", "left").select(
            "year", F.lit(file).alias("file"), F.array_join(F.concat(header, body), "\n").alias("value")))
    parts[0].union(parts[1]).repartition("year", "file").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("year", "file").text(path)


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files below ``path`` as written, with its fields read back."""
    files = spark.read.schema("value string, year int, file string").text(path, wholetext=True)
    # A record ends at a line feed outside quotes.
    records = F.regexp_extract_all("value", F.lit(r'((?:[^"\n]++|"[^"]*+")*+)\n'), 1)
    fields = ("iso_a2 string, full_name string, year int, forests_sqkm double, total_sqkm double, "
              "percentage_forest_cover double")
    rows = files.select("year", "file", F.posexplode(records).alias("record", "text")).withColumn(
        "_f", F.when(F.col("record") > 0, F.from_csv("text", fields, {"escape": '"', "multiLine": "true"})))
    return rows.select("year", "file", "record", "text",
                       *[F.col(f"_f.{c}").alias(c) for c in REPORT_COLUMNS if c != "year"])


# Reference SQL (DuckDB) for the oracle tests.
REPORT_COUNTRY_NAMES_SQL = """
SELECT DISTINCT year, CASE WHEN full_names = 'Namibia' THEN 'NA' ELSE country END AS iso_a2, full_names AS full_name
FROM fire_detections
WHERE length(CASE WHEN full_names = 'Namibia' THEN 'NA' ELSE country END) = 2
"""

UNMATCHED_REPORT_NAMES_SQL = """
WITH names AS (""" + REPORT_COUNTRY_NAMES_SQL + """),
codes AS (SELECT DISTINCT CASE name WHEN 'France' THEN 'FR' WHEN 'Norway' THEN 'NO' ELSE iso_a2 END AS iso_a2
          FROM country_shapes)
SELECT n.year, n.iso_a2, n.full_name FROM names n
WHERE NOT EXISTS (SELECT 1 FROM codes c WHERE c.iso_a2 = n.iso_a2 AND c.iso_a2 <> '-99')
"""
