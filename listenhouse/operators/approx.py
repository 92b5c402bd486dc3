"""Approximate most-played counts with a count-min sketch.

The sketch is ``depth`` rows of ``width`` counters. Each group ``(title, name)`` adds
its weight to one counter per row, chosen by a per-row hash; its estimate is the
smallest of its counters. Estimates never fall below the true count, and with
``width = ceil(e / epsilon)`` and ``depth = ceil(ln(1 / delta))`` a group's estimate
exceeds the true count by more than ``epsilon * N`` with probability at most
``delta`` (Cormode and Muthukrishnan, 2005), where ``N`` is the total weight.

The sketch is built as one aggregation into at most ``depth * width`` rows; that
fixed size is what allows it to be broadcast when groups look up their estimates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenhouse.operators import ranking

MAX_SKETCH_CELLS = 50_000_000
"""Upper bound on ``depth * width``, which keeps the broadcast sketch small."""


def sketch_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """``(depth, width)`` for an additive error ``epsilon * N`` with failure ``delta``."""
    if not (0 < epsilon < 1 and 0 < delta < 1):
        raise ValueError("epsilon and delta must lie strictly between 0 and 1")
    return max(1, math.ceil(math.log(1 / delta))), math.ceil(math.e / epsilon)


def _bucket(row: Column, width: int) -> Column:
    # Null flags keep (NULL, 'x') and ('x', NULL) apart: hashing skips NULL inputs.
    h = F.xxhash64(
        row,
        F.col("title").isNull(),
        F.coalesce(F.col("title"), F.lit("")),
        F.col("name").isNull(),
        F.coalesce(F.col("name"), F.lit("")),
    )
    return F.pmod(h, F.lit(width))


def count_min_sketch(weighted: DataFrame, depth: int, width: int) -> DataFrame:
    """``(row, bucket, total)`` counters from ``(title, name, w)`` weights."""
    if depth * width > MAX_SKETCH_CELLS:
        raise ValueError(f"sketch of {depth}x{width} cells exceeds {MAX_SKETCH_CELLS}")
    rows = weighted.select("title", "name", "w", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return rows.groupBy("row", _bucket(F.col("row"), width).alias("bucket")).agg(F.sum("w").alias("total"))


def estimate(groups: DataFrame, sketch: DataFrame, depth: int, width: int) -> DataFrame:
    """``(title, name, cnt_est)``: the smallest counter of each group."""
    probes = groups.select("title", "name", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    probes = probes.withColumn("bucket", _bucket(F.col("row"), width))
    # The sketch has at most depth * width rows, checked when it was built.
    hit = probes.join(F.broadcast(sketch), ["row", "bucket"])
    return hit.groupBy("title", "name").agg(F.min("total").cast("long").alias("cnt_est"))


def weighted_groups(pairs: DataFrame, songs_dim: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """Per-id partial measures as ``(title, name, w)`` rows, one per id combination."""
    s = songs_dim.where(F.col("song_id").isNotNull()).groupBy("song_id", "title").agg(F.count(F.lit(1)).alias("sc"))
    a = (
        artists_dim.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id", "name")
        .agg(F.count(F.lit(1)).alias("ac"))
    )
    return (
        pairs.join(s, "song_id")
        .join(a, "artist_id")
        .select("title", "name", (F.col("fc") * F.col("sc") * F.col("ac")).alias("w"))
    )


def approx_play_counts(weighted: DataFrame, epsilon: float = 0.001, delta: float = 0.001) -> DataFrame:
    """Every group of the measure with a count-min estimate ``cnt_est``."""
    depth, width = sketch_shape(epsilon, delta)
    sketch = count_min_sketch(weighted, depth, width)
    groups = weighted.select("title", "name").distinct()
    return estimate(groups, sketch, depth, width)


def approx_top(weighted: DataFrame, k: int = 10, epsilon: float = 0.001, delta: float = 0.001) -> DataFrame:
    """The ``k`` leading groups, chosen with the sketch and counted exactly.

    Let ``L`` be the smallest exact count among the ``k`` best estimates. Every true
    top-``k`` group counts at least ``L``, and estimates never undercount, so all of
    them are among the groups estimated at ``L`` or more. Only those candidates are
    counted exactly and ranked; the result therefore equals the exact ranking.
    """
    est = approx_play_counts(weighted, epsilon, delta)
    order = [F.col("cnt_est").desc(), F.col("title").asc_nulls_first(), F.col("name").asc_nulls_first()]
    first = est.orderBy(*order).limit(k)
    floor = _group_sums(_within(weighted, first)).agg(F.min("cnt")).first()[0]
    if floor is None:
        return ranking.top_k(est, k, count_column="cnt_est")
    candidates = est.where(F.col("cnt_est") >= F.lit(floor))
    exact = _group_sums(_within(weighted, candidates)).withColumnRenamed("cnt", "cnt_est")
    return ranking.top_k(exact, k, count_column="cnt_est")


def _within(weighted: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of ``weighted`` whose group is in ``groups``; NULL texts match NULL."""
    g = groups.select(F.col("title").alias("g_title"), F.col("name").alias("g_name"))
    cond = weighted["title"].eqNullSafe(g["g_title"]) & weighted["name"].eqNullSafe(g["g_name"])
    return weighted.join(g, cond, "left_semi")


def _group_sums(weighted: DataFrame) -> DataFrame:
    return weighted.groupBy("title", "name").agg(F.sum("w").cast("long").alias("cnt"))
