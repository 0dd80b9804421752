"""Exact quantiles without sorting a whole group in one task.

``percentile_approx`` (a mergeable Greenwald-Khanna sketch) brackets each
requested rank within ``n / accuracy``. The bracket is then narrowed by
histogram rounds: the values inside it are counted per equal-width bucket
(partial aggregation, so a shuffle carries at most one row per bucket and
task), and the bucket holding the target rank becomes the next bracket,
tightened to its own smallest and largest value. A bracket whose smallest
and largest value agree has its answer, however many rows tie on it; once
a bracket holds few rows, they are ranked exactly. No step ever gathers a
group, or the rows of a bracket beyond ``exact_rows``, into one task, so a
group holding a third of all rows is no different from a small one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
BUCKETS = 4096
# Brackets holding at most this many rows are ranked exactly in one task each.
EXACT_ROWS = 1_000_000
MAX_ROUNDS = 64
# Bracket tables up to this many rows (one per group and probability) are broadcast.
MAX_BROADCAST_BRACKETS = 1_000_000

_STATE = ["p", "k", "lo", "hi", "r", "rows", "done"]


def _with_brackets(vals: DataFrame, state: DataFrame, group: str, broadcast: bool) -> DataFrame:
    s = state.where(~F.col("done")).select(group, "p", "lo", "hi", "r")
    return vals.join(F.broadcast(s) if broadcast else s, group)


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float],
                    accuracy: int = ACCURACY, buckets: int = BUCKETS, exact_rows: int = EXACT_ROWS,
                    max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(group, p, q)``: the smallest value d with at least ``p`` of the group's values <= d.

    Rows whose value is NULL or NaN are ignored.
    """
    from treeline.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    v = F.col(value)
    vals = df.where(v.isNotNull() & ~F.isnan(v)).select(group, v.cast("double").alias("v"))
    slack = 2.0 / accuracy
    lo_p = [max(0.0, p - slack) for p in probs]
    hi_p = [min(1.0, p + slack) for p in probs]
    stats = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
        F.percentile_approx("v", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("v", hi_p, accuracy).alias("_hi"))
    per_p = stats.select(group, "n", "vmin", "vmax", F.posexplode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_lo").alias("lo"),
        F.col("_hi").alias("hi"))).alias("_i", "b"))
    per_p = per_p.select(group, "vmin", "vmax", F.col("b.p").alias("p"), F.col("b.lo").alias("lo"),
                         F.col("b.hi").alias("hi"),
                         F.greatest(F.ceil(F.col("b.p") * F.col("n")), F.lit(1)).cast("long").alias("k"))
    per_p = per_p.checkpoint()
    n_brackets = per_p.count()
    broadcast = n_brackets <= MAX_BROADCAST_BRACKETS
    if n_brackets == 0:
        return per_p.select(group, "p", F.col("lo").alias("q")).limit(0)

    # Check the sketch's bracket: the target rank k must fall inside it, else
    # widen to the group's full range. One pass counts both sides.
    j = vals.join(F.broadcast(per_p) if broadcast else per_p, group)
    counts = j.groupBy(group, "p").agg(F.count_if(F.col("v") < F.col("lo")).alias("below"),
                                       F.count_if(F.col("v") <= F.col("hi")).alias("upto"))
    c = per_p.join(counts, [group, "p"])
    ok = (F.col("below") < F.col("k")) & (F.col("upto") >= F.col("k"))
    state = c.select(
        group, "p", "k",
        F.when(ok, F.col("lo")).otherwise(F.col("vmin")).alias("lo"),
        F.when(ok, F.col("hi")).otherwise(F.col("vmax")).alias("hi"),
        F.when(ok, F.col("k") - F.col("below")).otherwise(F.col("k")).alias("r"),
        F.when(ok, F.col("upto") - F.col("below")).otherwise(F.lit(None).cast("long")).alias("rows"))
    state = state.withColumn("done", F.col("lo") == F.col("hi")).checkpoint()

    for _ in range(max_rounds):
        open_rows = state.where(~F.col("done")).agg(F.max(F.coalesce("rows", F.lit(math.inf)))).first()[0]
        if open_rows is None or open_rows <= exact_rows:
            break
        inside = _with_brackets(vals, state, group, broadcast).where(F.col("v").between(F.col("lo"), F.col("hi")))
        width = F.col("hi") - F.col("lo")
        frac = (F.col("v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        bucket = F.when(width > 0, F.least(F.floor(frac * buckets), F.lit(buckets - 1))).otherwise(F.lit(0))
        hist = inside.groupBy(group, "p", "r", bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
        w = Window.partitionBy(group, "p").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
        cum = hist.withColumn("cum", F.sum("c").over(w))
        chosen = cum.where((F.col("cum") - F.col("c") < F.col("r")) & (F.col("r") <= F.col("cum"))).select(
            group, "p", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"),
            (F.col("r") - (F.col("cum") - F.col("c"))).alias("r"), F.col("c").alias("rows"))
        moved = state.where(~F.col("done")).select(group, "p", "k").join(chosen, [group, "p"])
        moved = moved.withColumn("done", F.col("lo") == F.col("hi"))
        state = state.where(F.col("done")).unionByName(moved.select(group, *_STATE)).checkpoint()

    settled = state.where(F.col("done")).select(group, "p", F.col("lo").alias("q"))
    inside = _with_brackets(vals, state, group, broadcast).where(F.col("v").between(F.col("lo"), F.col("hi")))
    ranked = inside.withColumn("_rank", F.row_number().over(Window.partitionBy(group, "p").orderBy("v")))
    ranked = ranked.where(F.col("_rank") == F.col("r")).select(group, "p", F.col("v").alias("q"))
    return settled.unionByName(ranked)

