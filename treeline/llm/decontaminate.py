"""Benchmark decontamination: find documents that quote benchmark items.

An item is contained where 13 consecutive words of it occur in a document
(an item of fewer words: where all of it occurs). Words are runs of letters
and digits, compared with A-Z lower-cased.

Candidates come from winnowing: both sides hash every run of eight words and
keep, of each six neighbouring hashes, the smallest. Any shared span of
8 + 6 - 1 = 13 words then shares a kept hash, so no contained window is
missed. Hits are extended exactly: only documents that share a fingerprint
have their 13-word windows compared with the items'. Items of fewer than 13
words are fingerprinted by their whole word sequence, and documents by all
runs of those few lengths.

The fingerprints of the benchmark are counted first and broadcast up to
``sizes.BROADCAST_ROWS`` rows; beyond that the join shuffles both sides.

Defined results: null and wordless texts have no words and no hits; rows equal
in ``doc_id`` and text are reported once; items with the same words each count; an empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.sizes import small
from treeline.llm.wordexpr import bind
from treeline.session import checkpoint_root

WINDOW = 13
GRAM = 8
NEIGHBOURS = WINDOW - GRAM + 1
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def item_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    low = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def run_hashes(hashes: Column, length: int) -> Column:
    """Hash of every run of ``length`` elements, in order; empty if there are fewer."""
    whole = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (length - 1), F.lit(0)))
    return F.transform(whole, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + j) for j in range(1, length)]))


def fingerprints(hashes: Column) -> Column:
    """Winnowed run hashes: the smallest of every ``NEIGHBOURS`` consecutive ones, without repeats."""
    def smallest(g: Column) -> Column:
        whole = F.slice(g, F.lit(1), F.greatest(F.size(g) - (NEIGHBOURS - 1), F.lit(0)))
        return F.array_distinct(F.transform(
            whole, lambda x, i: F.least(x, *[F.get(g, i + j) for j in range(1, NEIGHBOURS)])))
    return bind(run_hashes(hashes, GRAM), smallest)


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda x: F.xxhash64(x))


def _window_rows(hashes: Column, lengths: list[int]) -> Column:
    """Every run of the given lengths as (length, window, at)."""
    def rows(length: int) -> Column:
        return F.transform(run_hashes(hashes, length), lambda x, i: F.struct(
            F.lit(length).alias("length"), x.alias("window"), i.alias("at")))
    return F.concat(*[rows(n) for n in lengths])


def _covered(spans: Column) -> Column:
    """Number of positions inside at least one (at, length) span."""
    def step(a: Column, s: Column) -> Column:
        end = F.greatest(s["at"] + s["length"], a["end"])
        return F.struct(end.alias("end"), (a["n"] + end - F.greatest(s["at"], a["end"])).alias("n"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.sort_array(spans), start, step, lambda a: a["n"].cast("long"))


def contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts words inside any contained window and ``items`` lists the
    ids of the items found, as sorted strings. A document is contaminated when
    at least one of ``one_in`` words is hit.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select("item_id", _hashed(item_words(F.col("text"))).alias("h")).where(F.size("h") > 0) \
        .withColumn("length", F.least(F.size("h"), F.lit(WINDOW))).checkpoint()
    # At most WINDOW - 1 different values, whatever the size of the benchmark.
    short = sorted(r["length"] for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect())
    lengths = [*short, WINDOW]

    windows = items.select("item_id", "length", F.explode(_window_rows(F.col("h"), lengths)).alias("w")) \
        .where(F.col("length") == F.col("w.length")).groupBy("w.length", "w.window") \
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids")).checkpoint()
    known = items.where(F.col("length") == WINDOW).select(F.explode(fingerprints(F.col("h"))).alias("known")) \
        .union(windows.where(F.col("length") < WINDOW).select("window")).distinct().checkpoint()

    def marks(h: Column) -> Column:
        return F.struct(F.size(h).cast("long").alias("n_words"),
                        F.array_distinct(F.concat(fingerprints(h), *[run_hashes(h, n) for n in short])).alias("marks"))

    version = F.xxhash64("text").alias("version")
    marked = docs.select("doc_id", version, bind(_hashed(item_words(F.col("text"))), marks).alias("t")) \
        .select("doc_id", "version", "t.n_words", F.explode_outer("t.marks").alias("mark"))
    searched = marked.join(small(known), F.col("mark") == F.col("known"), "left") \
        .groupBy("doc_id", "version", "n_words").agg(F.count("known").alias("shared")).checkpoint()

    suspects = searched.where(F.col("shared") > 0).select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
    spans = docs.select("doc_id", "text", version).join(
        small(suspects), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))) \
        .select("doc_id", "version", F.explode(bind(
            _hashed(item_words(F.col("text"))), lambda h: _window_rows(h, lengths))).alias("w")) \
        .select("doc_id", "version", "w.*").join(small(windows), ["length", "window"])
    found = spans.groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(
        _covered(F.collect_set(F.struct("at", "length"))).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"))

    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return searched.join(found, same, "left").select(
        "doc_id", "version", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"))


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search every document of a table folder for the items of its benchmark."""
    base = base_dir.rstrip("/")
    found = contamination(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
