"""Quality rules: plain text statistics, then robust multivariate outliers per language and source.

Every document gets counts of words, symbols, repeated lines and repeated
three-word windows. Two fixed rules reject very short and very repetitive
texts. For the rest, the counts become a vector of four transformed rates, and
the usual vector of each (language, source) is estimated by the minimum
covariance determinant: start at the coordinate-wise medians, keep the 75 % of
documents nearest to the centre, re-estimate centre and covariance from them,
repeat. A document is rejected when its squared Mahalanobis distance from the
centre exceeds ``max_distance``. Small groups borrow strength from their
language: the language's moments count as ``pool_rows`` extra documents.

Only mergeable sums and quantile sketches cross the network, so one source
may hold any share of the documents. Texts are read once.

Defined results: a null or blank text has no words and fails the base rules;
null ``lang`` or ``source`` form groups of their own; repeated rows are judged
one by one and get equal verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm.wordexpr import bind, content_lines, words
from treeline.session import checkpoint_root

MIN_WORDS = 50
KEEP_SHARE = 0.75
# Squared distance beyond which a document is an outlier: one normal
# four-dimensional vector in 20,000 lies further out.
MAX_DISTANCE = 25.0
POOL_ROWS = 200
CORE_STEPS = 2
# Covariance of the nearest 75 % of a four-dimensional normal sample,
# relative to that of the whole sample.
CORE_SHRINK = 0.67

AXES = ("word_length", "symbol_rate", "line_repeats", "phrase_repeats")
# Smallest spread taken seriously on each axis: most clean texts have no
# symbols and no repeated line, which would make any at all an outlier.
FLOORS = (0.12, 0.12, 0.12, 0.06)
GROUP = ("lang", "source")


def repeated_window_words(word_list: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text."""
    hashes = F.transform(word_list, lambda x: F.xxhash64(x))

    def windows(h: Column) -> Column:
        # Sorted by hash, then position, which brings equal windows together.
        n = F.greatest(F.size(h) - 2, F.lit(0))
        return F.sort_array(F.transform(F.slice(h, F.lit(1), n), lambda x, i: F.struct(
            F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("hash"), i.alias("at"))))

    def positions(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: F.coalesce(x["hash"] == F.get(s, i - 1)["hash"], F.lit(False))
                         | F.coalesce(x["hash"] == F.get(s, i + 1)["hash"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    return bind(hashes, lambda h: bind(windows(h), lambda s: bind(positions(s), covered)))


def text_statistics(text: Column) -> Column:
    """Struct of the counts that the rules are built on."""
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    repeats = bind(content_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        repeats.cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words")))


def _axes() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n), F.sqrt(F.col("n_symbols") / n),
            F.sqrt(F.col("n_dup_lines") / n), F.col("n_repeat_words") / n]


def _join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    right = groups.withColumnsRenamed({g: f"_{g}" for g in GROUP})
    same = [rows[g].eqNullSafe(right[f"_{g}"]) for g in GROUP]
    return rows.join(right, same[0] & same[1], "left").drop(*[f"_{g}" for g in GROUP])


def _moments(core: DataFrame) -> DataFrame:
    pairs = list(combinations_with_replacement(AXES, 2))
    sums = [F.count(F.lit(1)).cast("double").alias("m")] + [F.sum(a).alias(f"s_{a}") for a in AXES]
    sums += [F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for a, b in pairs]
    own = core.groupBy(*GROUP).agg(*sums)
    names = [c for c in own.columns if c not in GROUP]
    pool = own.groupBy(F.col("lang").alias("_lang")).agg(*[F.sum(c).alias(f"p_{c}") for c in names])
    share = F.lit(float(POOL_ROWS)) / F.col("p_m")
    return own.join(pool, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        *GROUP, *[(F.col(c) + share * F.col(f"p_{c}")).alias(c) for c in names])


def _centre_and_factor(moments: DataFrame) -> DataFrame:
    """Centre and lower Cholesky factor of each group's covariance, entry by entry."""
    out = moments.select(*GROUP, "*").select(
        *[moments[g] for g in GROUP], *[(F.col(f"s_{a}") / F.col("m")).alias(f"c_{a}") for a in AXES],
        *[((F.col(f"s_{a}_{b}") - F.col(f"s_{a}") * F.col(f"s_{b}") / F.col("m")) / F.col("m") / F.lit(CORE_SHRINK)
           + F.lit(FLOORS[AXES.index(a)] ** 2 if a == b else 0.0)).alias(f"v_{a}_{b}")
          for a, b in combinations_with_replacement(AXES, 2)])
    for j, b in enumerate(AXES):
        done = sum((F.col(f"l_{b}_{k}") ** 2 for k in AXES[:j]), F.lit(0.0))
        out = out.withColumn(f"l_{b}_{b}", F.sqrt(F.greatest(F.col(f"v_{b}_{b}") - done, F.lit(FLOORS[j] ** 2 / 4))))
        out = out.withColumns({f"l_{a}_{b}": (F.col(f"v_{b}_{a}") - sum(
            (F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in AXES[:j]), F.lit(0.0))) / F.col(f"l_{b}_{b}")
            for a in AXES[j + 1:]})
    keep = [c for c in out.columns if c.startswith(("c_", "l_"))]
    return out.select(*GROUP, *keep)


def _with_distance(rows: DataFrame, factors: DataFrame) -> DataFrame:
    out, columns = _join_groups(rows, factors), rows.columns
    for i, a in enumerate(AXES):
        rest = F.col(a) - F.col(f"c_{a}") - sum((F.col(f"l_{a}_{k}") * F.col(f"y_{k}") for k in AXES[:i]), F.lit(0.0))
        out = out.withColumn(f"y_{a}", rest / F.col(f"l_{a}_{a}"))
    return out.select(*columns, sum((F.col(f"y_{a}") ** 2 for a in AXES), F.lit(0.0)).alias("distance"))


def fit_groups(rows: DataFrame) -> DataFrame:
    """Robust centre and covariance factor per group from rows that carry the four axes."""
    quartiles = rows.groupBy(*GROUP).agg(*[
        F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"q_{a}") for a in AXES])
    start = sum((((F.col(a) - F.col(f"q_{a}")[1]) / (
        (F.col(f"q_{a}")[2] - F.col(f"q_{a}")[0]) / 1.35 + F.lit(f))) ** 2 for a, f in zip(AXES, FLOORS)), F.lit(0.0))
    near = _join_groups(rows, quartiles).select(*rows.columns, start.alias("distance"))
    for step in range(CORE_STEPS):
        limits = near.groupBy(*GROUP).agg(F.percentile_approx("distance", KEEP_SHARE, 1000).alias("limit"))
        core = _join_groups(near, limits).where(F.col("distance") <= F.col("limit"))
        factors = _centre_and_factor(_moments(core)).checkpoint()
        near = _with_distance(rows, factors)
    return factors


def judge_documents(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """One row per document row: its counts, ``base_failed``, ``distance`` and ``kept``."""
    checkpoint_root(docs.sparkSession)
    counted = docs.select("doc_id", *GROUP, text_statistics(F.col("text")).alias("t")) \
        .select("doc_id", *GROUP, "t.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = counted.withColumn("base_failed", failed).withColumns(dict(zip(AXES, _axes()))).checkpoint()
    factors = fit_groups(rows.where(~F.col("base_failed")))
    kept = ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= F.lit(max_distance))
    return _with_distance(rows, factors).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", kept.alias("kept"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document of ``<base_dir>/documents.parquet``."""
    return judge_documents(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))
