"""Exact ranks, positions and quantiles without a global sort in one task.

A window ordered over a whole column runs in a single task, and partitioning
by a segment still leaves a hot segment (one state may hold 40% of orders) in
one task.  The operators here therefore work on counts per distinct value and
compute running sums inside value ranges:

1. reduce rows to one row per (segment, value) with their counts,
2. split each segment's value axis into ranges at approximate quantile cut
   points (the cut points only affect balance, never the result),
3. run the ordered window inside (segment, range) and add each range's offset,
   taken from a small table of range totals.

Every result is exact; only the work split depends on the approximation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64
_SALT_BUCKETS = 32


def _list(by) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def join_by(df: DataFrame, other: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``by``; with no keys, ``other`` is a single summary row attached to every row.

    ``other`` holds a few rows for each segment.  It goes to every task, so that the rows of a
    large segment stay spread over many tasks instead of being sorted in one."""
    by = _list(by)
    if by:
        return df.join(F.broadcast(other), by, how)
    one = F.lit(1).alias("_one")
    return df.select("*", one).join(F.broadcast(other.select("*", one)), "_one", how).drop("_one")


def prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    sum_cols: Sequence[str],
    order_cols: Sequence[str] | None = None,
    ranges: int = DEFAULT_RANGES,
    suffix: str = "_below",
) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows of the same segment sorting strictly before.

    ``df`` must hold one row per (by, order_cols); ``value`` is the leading
    numeric sort column.  Sums are exclusive, so the first row gets 0.
    """
    by = _list(by)
    order_cols = list(order_cols) if order_cols else [value]
    probs = [i / ranges for i in range(1, ranges)]
    cut_agg = F.percentile_approx(F.col(value).cast("double"), probs, 10000).alias("_cuts")
    cuts = df.groupBy(*by).agg(cut_agg) if by else df.agg(cut_agg)
    joined = join_by(df, cuts, by)
    bucketed = joined.withColumn(
        "_range", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(value).cast("double")))
    ).drop("_cuts")

    w = (
        Window.partitionBy(*(by + ["_range"]))
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = bucketed.select(
        "*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_in_{c}") for c in sum_cols]
    )
    totals = bucketed.groupBy(*(by + ["_range"])).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    wo = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1) if by else (
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *(by + ["_range"]),
        *[F.coalesce(F.sum(f"_tot_{c}").over(wo), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    out = join_by(within, offsets, by + ["_range"])
    return out.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"{c}{suffix}") for c in sum_cols],
    )


def value_counts(df: DataFrame, by: Sequence[str], value: str, count_col: str = "cnt") -> DataFrame:
    """One row per (by, value) with the number of rows; null values are dropped."""
    by = _list(by)
    return df.where(F.col(value).isNotNull()).groupBy(*(by + [value])).agg(F.count(F.lit(1)).alias(count_col))


def tie_table(df: DataFrame, by: Sequence[str], value: str, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """(by, value, cnt, cnt_below): counts per distinct value and rows strictly below it."""
    return prefix_sums(value_counts(df, by, value), by, value, ["cnt"], ranges=ranges)


def midranks(df: DataFrame, by: Sequence[str], value: str, out: str = "midrank") -> DataFrame:
    """Add the average rank of ``value`` within each segment: rows below + (ties + 1) / 2."""
    by = _list(by)
    ties = tie_table(df, by, value).select(
        *(by + [value]), (F.col("cnt_below") + (F.col("cnt") + 1) / 2.0).cast("double").alias(out)
    )
    return df.join(ties, by + [value], "left")


def positions(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tiebreak: str,
    out: str = "position",
    salt_buckets: int = _SALT_BUCKETS,
) -> DataFrame:
    """Add a 1-based position in ascending ``value`` order per segment; tied rows get consecutive positions.

    Ties are split by a hash salt of ``tiebreak`` before the per-row window, so
    a value shared by many rows is numbered by many tasks.
    """
    by = _list(by)
    salted = df.where(F.col(value).isNotNull()).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(salt_buckets))
    )
    counts = salted.groupBy(*(by + [value, "_salt"])).agg(F.count(F.lit(1)).alias("_n"))
    below = prefix_sums(counts, by, value, ["_n"], order_cols=[value, "_salt"]).select(
        *(by + [value, "_salt"]), "_n_below"
    )
    w = Window.partitionBy(*(by + [value, "_salt"])).orderBy(tiebreak)
    return (
        salted.join(below, by + [value, "_salt"], "inner")
        .withColumn(out, (F.col("_n_below") + F.row_number().over(w)).cast("long"))
        .drop("_salt", "_n_below")
    )


def group_totals(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    by = _list(by)
    agg = [F.count(F.col(value)).alias("n")]
    return df.groupBy(*by).agg(*agg) if by else df.agg(*agg)


def quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: dict[str, float],
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Exact quantiles by linear interpolation at position p (n - 1) of the sorted values.

    Returns one row per segment with one column per entry of ``probs`` (plus n).
    Works from counts per distinct value, so no segment is held in one buffer.
    """
    by = _list(by)
    ties = tie_table(df, by, value, ranges)
    totals = ties.groupBy(*by).agg(F.sum("cnt").alias("_n")) if by else ties.agg(F.sum("cnt").alias("_n"))
    t = join_by(ties, totals, by)
    v = F.col(value).cast("double")
    aggs = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * float(p)
        lo = F.floor(h)
        hi = F.ceil(h)
        in_lo = (F.col("cnt_below") <= lo) & (lo < F.col("cnt_below") + F.col("cnt"))
        in_hi = (F.col("cnt_below") <= hi) & (hi < F.col("cnt_below") + F.col("cnt"))
        aggs += [
            F.max(F.when(in_lo, v)).alias(f"_{name}_lo"),
            F.max(F.when(in_hi, v)).alias(f"_{name}_hi"),
            F.max(h - lo).alias(f"_{name}_frac"),
        ]
    red = t.groupBy(*by).agg(F.max("_n").alias("n"), *aggs) if by else t.agg(F.max("_n").alias("n"), *aggs)
    cols = [F.col(c) for c in by] + [F.col("n").cast("long").alias("n")]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return red.select(*cols)


def group_value_table(
    df: DataFrame,
    strata: Sequence[str],
    group_idx: str,
    k: int,
    value: str,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Counts of each group at each distinct value, with running counts below it.

    ``group_idx`` holds a group ordinal 0..k-1.  The result has one row per
    (strata, value) and columns c0..c{k-1}, t (all groups), and the exclusive
    running sums c<i>_below and t_below.  Every two-sample and k-sample rank
    statistic of the groups follows from this table by plain aggregation.
    """
    strata = _list(strata)
    kept = df.where(F.col(value).isNotNull() & F.col(group_idx).isNotNull())
    counts = kept.groupBy(*(strata + [value])).agg(
        *[F.count_if(F.col(group_idx) == i).alias(f"c{i}") for i in range(k)],
        F.count(F.lit(1)).alias("t"),
    )
    return prefix_sums(counts, strata, value, [f"c{i}" for i in range(k)] + ["t"], ranges=ranges)


def as_double(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")
