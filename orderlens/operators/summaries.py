"""Distribution summaries behind the charts: histograms, box plots, probability
plots, empirical CDF heights and kernel densities, as tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from orderlens.functions import special as sp
from orderlens.operators.ranks import _list, join_by, positions, quantiles


def _grp(df, by):
    return df.groupBy(*by) if by else df.groupBy()


def _attach(df: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    return join_by(df, stats, by)


def box_stats(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values within 1.5 IQR, outliers."""
    by = _list(by)
    q = quantiles(df, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    j = _attach(df.where(F.col(value).isNotNull()), q, by)
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(value).cast("double")
    red = _grp(j, by).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_f, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_f, v)).alias("whisker_high"),
        F.count_if((v < lo_f) | (v > hi_f)).alias("n_outliers"),
    )
    return red.select(*by, F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high", F.col("n_outliers").cast("long"))


def describe(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """n, mean, sample std, min, quartiles, max and IQR."""
    by = _list(by)
    v = F.col(value).cast("double")
    base = _grp(df.where(F.col(value).isNotNull()), by).agg(
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    q = quantiles(df, by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    j = q.join(base, by) if by else _attach(q, base, [])
    return j.select(*by, "n", "mean", "std", "min", "q1", "median", "q3", "max", (F.col("q3") - F.col("q1")).alias("iqr"))


def histogram(df: DataFrame, by: Sequence[str], value: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over each segment's [min, max], the last bin closed; empty bins kept.

    Bin edges are min + i (max - min) / bins; a value on an inner edge belongs
    to the bin that starts there.  When min = max the first bin holds every
    value and the other bins are empty, all with zero width.
    """
    by = _list(by)
    v = F.col(value).cast("double")
    kept = df.where(F.col(value).isNotNull())
    st = _grp(kept, by).agg(F.min(v).alias("_min"), F.max(v).alias("_max"), F.count(v).alias("_total"))
    st = st.withColumn("_w", (F.col("_max") - F.col("_min")) / bins)
    j = _attach(kept, st, by)
    w = F.col("_w")
    raw = F.floor(F.try_divide(v - F.col("_min"), w)).cast("int")

    def edge(k):
        return F.col("_min") + k * w

    adj = F.when(v < edge(raw), raw - 1).when((v >= edge(raw + 1)) & (raw < bins - 1), raw + 1).otherwise(raw)
    b = F.when(w == 0, 1).otherwise(F.least(F.greatest(adj, F.lit(0)), F.lit(bins - 1)) + 1)
    counts = j.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = st.select(*by, "_min", "_max", "_w", "_total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, by + ["bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    lo = F.col("_min") + (F.col("bin") - 1) * w
    hi = F.when(F.col("bin") == bins, F.col("_max")).otherwise(F.col("_min") + F.col("bin") * w)
    return out.select(
        *by,
        F.col("bin").cast("int"),
        lo.alias("lo"),
        F.when(w == 0, F.col("_max")).otherwise(hi).alias("hi"),
        n.alias("n"),
        F.when(w > 0, n / (F.col("_total") * w)).alias("density"),
    )


def ecdf(df: DataFrame, by: Sequence[str], value: str, id_col: str) -> DataFrame:
    """Height i/n of the i-th sorted value per segment; tied values take consecutive positions."""
    by = _list(by)
    pos = positions(df, by, value, id_col)
    tot = _grp(df.where(F.col(value).isNotNull()), by).agg(F.count(F.lit(1)).alias("_n"))
    j = _attach(pos, tot, by)
    return j.select(*by, id_col, value, "position", (F.col("position") / F.col("_n")).alias("height"))


def qq_points(df: DataFrame, by: Sequence[str], value: str, id_col: str) -> DataFrame:
    """Sorted values against normal quantiles at Filliben's positions, with the least-squares line."""
    by = _list(by)
    pos = positions(df, by, value, id_col, out="i")
    tot = _grp(df.where(F.col(value).isNotNull()), by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    j = _attach(pos, tot, by)
    n, i = F.col("_n").cast("double"), F.col("i").cast("double")
    last = F.pow(F.lit(0.5), 1.0 / n)
    u = F.when(i == n, last).when(i == 1, 1.0 - last).otherwise((i - 0.3175) / (n + 0.365))
    pts = j.select(*by, "i", sp.norm_ppf(u).alias("theoretical"), F.col(value).cast("double").alias("value"))
    line = _grp(pts, by).agg(
        F.regr_slope("value", "theoretical").alias("slope"), F.regr_intercept("value", "theoretical").alias("intercept")
    )
    return _attach(pts, line, by).select(*by, F.col("i").cast("long"), "theoretical", "value", "slope", "intercept")


_KDE_SCHEMA = StructType(
    [
        StructField("_seg", StringType()),
        StructField("point", IntegerType()),
        StructField("partial", DoubleType()),
    ]
)


def kde(df: DataFrame, by: str | list[str], value: str, points: int = 1000, margin: float = 0.5) -> DataFrame:
    """Gaussian kernel density per segment on ``points`` grid points reaching ``margin`` ranges past
    each end; bandwidth s n^(-1/5) with the sample std s.

    Rows are first reduced to counts per distinct (segment, value), which
    Spark combines before the shuffle, so the kernel work grows with distinct
    values (money amounts repeat heavily) rather than with rows.  Each task
    adds up the count-weighted kernels of its values on every grid point
    (vectorised in NumPy), and Spark sums the partial curves per (segment,
    point), so no segment is gathered into one task.
    """
    by = [by] if isinstance(by, str) else by
    key = F.to_json(F.struct(*by)).alias("_seg")
    v = F.col(value).cast("double")
    kept = df.dropna(subset=[value, *by])
    st = kept.groupBy(*by).agg(
        F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_min"), F.max(v).alias("_max")
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    beyond = margin * (F.col("_max") - F.col("_min"))
    meta = st.select(
        key, *by, "_n", (F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).alias("_h"),
        (F.col("_min") - beyond).alias("_lo"), (F.col("_max") + beyond).alias("_hi"),
    )
    counts = kept.groupBy(key, v.alias("_x")).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    j = counts.join(meta.select("_seg", "_h", "_lo", "_hi"), "_seg")

    def partial_curves(batches):
        acc: dict[str, np.ndarray] = {}
        grids: dict[str, tuple[np.ndarray, float]] = {}
        for pdf in batches:
            for key, g in pdf.groupby("_seg", sort=False):
                h = float(g["_h"].iloc[0])
                if key not in grids:
                    grids[key] = (np.linspace(float(g["_lo"].iloc[0]), float(g["_hi"].iloc[0]), points), h)
                grid, _ = grids[key]
                xs = g["_x"].to_numpy()
                ws = g["_w"].to_numpy()
                total = acc.get(key)
                for start in range(0, len(xs), 2048):
                    chunk = xs[start : start + 2048]
                    z = (grid[None, :] - chunk[:, None]) / h
                    s = (np.exp(-0.5 * z * z) * ws[start : start + 2048, None]).sum(axis=0)
                    total = s if total is None else total + s
                acc[key] = total
        for key, total in acc.items():
            yield pd.DataFrame({"_seg": key, "point": np.arange(1, points + 1, dtype=np.int32), "partial": total})

    sums = j.mapInPandas(partial_curves, _KDE_SCHEMA).groupBy("_seg", "point").agg(F.sum("partial").alias("_sum"))
    out = sums.join(meta, "_seg")
    x = F.col("_lo") + (F.col("point") - 1) * (F.col("_hi") - F.col("_lo")) / (points - 1)
    dens = F.col("_sum") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    return out.select(*by, F.col("point").cast("int"), x.alias("x"), dens.alias("density"))
