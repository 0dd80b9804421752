"""Typed readers for the input tables.

Every reader applies an explicit schema, so that a large scan never pays for
schema inference and every downstream job sees stable types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeline.operators.polygons import turn_rings

GT_SCHEMA = T.StructType([
    T.StructField("x0", T.DoubleType()), T.StructField("y0", T.DoubleType()),
    T.StructField("dx", T.DoubleType()), T.StructField("dy", T.DoubleType()),
    T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
])

SCANLINE_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("granule_id", T.LongType()),
    T.StructField("band", T.StringType()), T.StructField("row", T.IntegerType()),
    T.StructField("gt", GT_SCHEMA), T.StructField("values", T.ArrayType(T.DoubleType())),
])

RAW_SCANLINE_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("granule_id", T.LongType()),
    T.StructField("band", T.StringType()), T.StructField("row", T.IntegerType()),
    T.StructField("gt", GT_SCHEMA), T.StructField("dtype", T.StringType()),
    T.StructField("data", T.BinaryType()),
])

# Fire records: the columns every job relies on, in file order.
FIRE_COLUMNS = [
    ("year", T.IntegerType()), ("index", T.LongType()), ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()), ("brightness", T.DoubleType()), ("scan", T.DoubleType()),
    ("track", T.DoubleType()), ("acq_date", T.StringType()), ("acq_time", T.StringType()),
    ("satellite", T.StringType()), ("instrument", T.StringType()), ("confidence", T.IntegerType()),
    ("version", T.StringType()), ("bright_t31", T.DoubleType()), ("frp", T.DoubleType()),
    ("daynight", T.StringType()), ("country", T.StringType()), ("full_names", T.StringType()),
    ("loaded_at", T.TimestampType()),
]
FIRE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FIRE_COLUMNS])
FIRE_NAMES = [n for n, _ in FIRE_COLUMNS]

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
COUNTRY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("iso_a2", T.StringType()),
    T.StructField("iso_a3", T.StringType()), T.StructField("featurecla", T.StringType()),
    T.StructField("geom", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
])

BOX_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("granule_id", T.LongType()),
    T.StructField("row", T.IntegerType()), T.StructField("col_start", T.IntegerType()),
    T.StructField("col_end", T.IntegerType()), T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()), T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()), T.StructField("tree_cover", T.DoubleType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("granule_id", T.LongType()),
    T.StructField("stage", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("logged_at", T.TimestampType()),
    T.StructField("host", T.StringType()), T.StructField("message", T.StringType()),
])

TABLE_SCHEMAS = {
    "tile_rows": SCANLINE_SCHEMA,
    "granule_rows": RAW_SCANLINE_SCHEMA,
    "fire_detections": FIRE_SCHEMA,
    "country_shapes": COUNTRY_SCHEMA,
    "granule_log": LOG_SCHEMA,
    "granule_manifest": T.StructType([
        T.StructField("year", T.IntegerType()), T.StructField("granule_id", T.LongType()),
        T.StructField("url", T.StringType())]),
    "granule_files": T.StructType([
        T.StructField("year", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("length", T.LongType())]),
}


def read_table(spark: SparkSession, base_dir: str, name: str, balance: bool = True) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan.
    With ``balance``, a scan that yields fewer splits than the cluster has
    cores (a small table stored as one file and row group) is spread
    round-robin over ``defaultParallelism`` partitions, so the CPU-heavy
    per-row work after it uses every core. A large table already has more
    splits than cores and is left exactly as scanned: no extra shuffle.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if balance:
        df = balance_partitions(df)
    return df


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was stored there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_version(spark: SparkSession, base_dir: str, name: str) -> tuple:
    """Changes whenever a file of the table does: from names, sizes and times, without reading any content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(f"{base_dir.rstrip('/')}/{name}.parquet").select("path", "length", "modificationTime"))
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first())


def balance_partitions(df: DataFrame) -> DataFrame:
    """Round-robin repartition only when the scan has fewer splits than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_fire_years(spark: SparkSession, files: dict[int, str]) -> DataFrame:
    """Read one fire CSV file (or folder with one header) per year and put them together by column name.

    Each year's header is its own, so files may order their columns differently
    or lack some; columns that only some years have are null in the others.
    """
    years = [read_fire_csv(spark, path, year) for year, path in sorted(files.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), years)


def read_fire_csv(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read a cleaned fire CSV file into the typed fire schema; :func:`read_fire_years` reads several.

    The first column is the row id whatever its header says. Known columns are
    cast with ``try_cast`` (a malformed value becomes NULL instead of failing
    the job); unknown columns are kept as text. With ``year`` None, the year is
    taken from a ``year=<y>`` folder or from the last digits of the file name.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("inferSchema", False).csv(path))
    first = raw.columns[0]
    if first != "index":
        raw = raw.withColumnRenamed(first, "index")
    if year is not None:
        raw = raw.withColumn("year", F.lit(year).cast("string"))
    elif "year" not in raw.columns:
        raw = raw.withColumn(
            "year", F.regexp_extract(F.input_file_name(), r"(\d{4})[^/]*$", 1))
    out = []
    for n, t in FIRE_COLUMNS:
        if n in raw.columns:
            out.append(F.expr(f"try_cast(`{n}` AS {t.simpleString()})").alias(n))
        else:
            out.append(F.lit(None).cast(t).alias(n))
    extras = [F.col(f"`{c}`") for c in raw.columns if c not in FIRE_NAMES]
    return raw.select(*out, *extras)


def read_outline_features(spark: SparkSession, path: str) -> DataFrame:
    """Country outlines as ``(name, iso_a2, iso_a3, featurecla, geom)`` from GeoJSON with one feature on each line.

    Properties are text as written, whether their names are in upper or lower
    case: '-99' and 'NA' are codes like any other. A Polygon becomes a list of one.
    Polygons, rings and vertices keep their order and their exact coordinates, but
    rings are turned to run as this library expects (outlines as exported from
    shapefiles run the other way round). ``geom`` is null for a feature of another type.
    """
    feature = T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]))])
    raw = spark.read.schema(feature).json(path)
    coordinates, kind = F.col("geometry.coordinates"), F.col("geometry.type")
    polygons = F.when(kind == "Polygon", F.array(F.from_json(coordinates, "array<array<array<double>>>"))) \
        .when(kind == "MultiPolygon", F.from_json(coordinates, "array<array<array<array<double>>>>"))
    vertices = F.transform(polygons, lambda polygon: F.transform(polygon, lambda ring: F.transform(
        ring, lambda xy: F.struct(F.get(xy, 0).alias("x"), F.get(xy, 1).alias("y")))))
    written = F.col("properties")
    named = [F.coalesce(written[n.upper()], written[n]).alias(n) for n in ("name", "iso_a2", "iso_a3", "featurecla")]
    return raw.select(*named, vertices.alias("geom")).withColumn("geom", turn_rings(F.col("geom")))


def load_country_outlines(spark: SparkSession, features: str, base_dir: str) -> DataFrame:
    """Store the outlines of a GeoJSON file as the table of ``base_dir`` that the country jobs read; replaces an earlier one."""
    read_outline_features(spark, features).write.mode("overwrite").parquet(f"{base_dir.rstrip('/')}/country_shapes.parquet")
    return read_table(spark, base_dir, "country_shapes")


def read_granule_listing(spark: SparkSession, root: str) -> DataFrame:
    """List ``<root>/<year>/<file>`` as ``(year, name, length)``.

    Uses the ``binaryFile`` source with the content column pruned, so only
    file metadata is read. Empty files are not listed by that source, which
    suits the completeness and pending checks where empty means missing.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(root).select("path", "length"))
    return files.select(
        F.regexp_extract("path", r"/(\d{4})/[^/]+$", 1).cast("int").alias("year"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("name"),
        F.col("length"))


def read_manifest_text(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Read a URL-per-line manifest; the 0-based line number is the granule id."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\n")).alias("granule_id", "url"))
    return lines.where(F.length("url") > 0).select(
        F.lit(year).cast("int").alias("year"), F.col("granule_id").cast("long"), F.col("url"))
