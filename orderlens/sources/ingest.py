"""Validate, quarantine, deduplicate and write raw extracts as keyed tables.

Per table the job is: type each column (text measures are parsed, values
that do not fit the declared type reject the row), apply length and
required-key rules, send rejected rows to a quarantine with the failing column
and reason, keep the first row per key among the valid rows, and replace the
target table.  Rejection happens before deduplication, so a valid later row
can win over an invalid earlier one.

Counts reconcile exactly: rows_read = rows_rejected + rows_duplicate + rows_loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
    TimestampNTZType,
    TimestampType,
    DataType,
)

from orderlens.sources.csv_files import FILE_COL, ROW_COL
from orderlens.sources.rules import LoadRule

REASON = "reject_reason"
REJECT_COL = "reject_column"
ARRIVAL = "ingested_at"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_INT_TEXT = r"^[+-]?[0-9]+(\.0*)?$"


@dataclass
class LoadResult:
    rule: LoadRule
    table: DataFrame
    rejects: DataFrame
    audit: DataFrame


def _parse(raw: Column, raw_type: DataType, target: str) -> tuple[Column, Column]:
    """Return (typed value, failure reason or null) for one column."""
    none = F.lit(None).cast("string")
    if target == "int":
        if isinstance(raw_type, (IntegerType, ShortType, ByteType)):
            return raw.cast("int"), none
        if isinstance(raw_type, LongType):
            ok = raw.between(INT_MIN, INT_MAX)
            return F.when(ok, raw.cast("int")), F.when(raw.isNotNull() & ~ok, "out_of_int_range")
        if isinstance(raw_type, (DoubleType, FloatType)):
            integral = raw == F.floor(raw)
            ok = integral & raw.between(INT_MIN, INT_MAX)
            reason = F.when(raw.isNull(), None).when(~integral, "not_an_integer").when(~ok, "out_of_int_range")
            return F.when(ok, raw.cast("int")), reason
        text = F.trim(raw.cast("string"))
        blank = text.isNull() | (text == "")
        shaped = text.rlike(_INT_TEXT)
        whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
        big = whole.try_cast("decimal(38,0)")
        in_range = big.isNotNull() & big.between(INT_MIN, INT_MAX)
        value = F.when(~blank & shaped & in_range, big.cast("int"))
        reason = F.when(blank, None).when(~shaped, "not_an_integer").when(~in_range, "out_of_int_range")
        return value, reason
    if target == "double":
        if isinstance(raw_type, (DoubleType, FloatType, IntegerType, LongType, ShortType, ByteType)):
            v = raw.cast("double")
            return F.when(~F.isnan(v), v), none
        text = F.trim(raw.cast("string"))
        v = text.try_cast("double")
        blank = text.isNull() | (text == "")
        return F.when(~blank & ~F.isnan(v), v), F.when(~blank & v.isNull(), "not_a_number")
    if target == "timestamp_ntz":
        if isinstance(raw_type, TimestampNTZType):
            return raw, none
        if isinstance(raw_type, TimestampType):
            return raw.cast("timestamp_ntz"), none
        text = F.trim(raw.cast("string"))
        v = text.try_cast("timestamp_ntz")
        blank = text.isNull() | (text == "")
        return F.when(~blank, v), F.when(~blank & v.isNull(), "not_a_timestamp")
    if target == "string":
        if isinstance(raw_type, StringType):
            return raw, none
        return raw.cast("string"), none
    raise ValueError(f"unsupported target type {target}")


def flag_rows(raw: DataFrame, rule: LoadRule) -> DataFrame:
    """Typed columns of the rule plus reject_column and reject_reason (null when valid).

    Raw columns that the rule does not name are kept for the quarantine.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    checks: list[tuple[Column, str, Column]] = []
    typed: list[Column] = []
    for col in rule.columns:
        if col.raw not in types:
            raise ValueError(f"{rule.source}: missing column {col.raw}")
        rc = F.col(col.raw)
        value, parse_fail = _parse(rc, types[col.raw], col.dtype)
        typed.append(value.alias(col.name))
        if col.name in rule.required:
            checks.append((value.isNull() & parse_fail.isNull(), col.name, F.lit("missing_key")))
        if col.max_len is not None:
            checks.append((F.length(rc.cast("string")) > col.max_len, col.name, F.lit("too_long")))
        checks.append((parse_fail.isNotNull(), col.name, parse_fail))
    col_expr = None
    reason_expr = None
    for cond, name, why in checks:
        col_expr = F.when(cond, name) if col_expr is None else col_expr.when(cond, name)
        reason_expr = F.when(cond, why) if reason_expr is None else reason_expr.when(cond, why)
    passthrough = [c for c in raw.columns if c not in {x.name for x in rule.columns}]
    return raw.select(
        *typed,
        *[F.col(c) for c in passthrough],
        col_expr.alias(REJECT_COL),
        reason_expr.alias(REASON),
    )


def _first_order(flagged: DataFrame, rule: LoadRule) -> list[Column]:
    if rule.first_by == "file":
        if FILE_COL in flagged.columns and ROW_COL in flagged.columns:
            return [F.col(FILE_COL).asc(), F.col(ROW_COL).asc()]
        return [F.col("_arrival_seq").asc()]
    order = [F.col(ARRIVAL).asc_nulls_last()] if ARRIVAL in flagged.columns else []
    # Remaining columns only make the pick among rows that arrived together repeatable.
    return order + [F.col(c).asc_nulls_first() for c in rule.names if c not in rule.key]


def _prepared(raw: DataFrame, rule: LoadRule) -> DataFrame:
    if ARRIVAL in raw.columns and isinstance(raw.schema[ARRIVAL].dataType, StringType):
        raw = raw.withColumn(ARRIVAL, F.col(ARRIVAL).try_cast("timestamp_ntz"))
    if rule.first_by == "file" and not (FILE_COL in raw.columns and ROW_COL in raw.columns):
        raw = raw.withColumn("_arrival_seq", F.monotonically_increasing_id())
    return flag_rows(raw, rule)


def _ranked(flagged: DataFrame, rule: LoadRule) -> DataFrame:
    """Valid rows numbered by arrival within their key.

    Only valid rows enter the window: every key column is required, so no
    valid row has a null key, and rejected rows (null keys among them, which
    would all share one window partition) never reach the shuffle."""
    valid = flagged.where(F.col(REASON).isNull())
    w = Window.partitionBy(*rule.key).orderBy(*_first_order(flagged, rule))
    return valid.withColumn("_rank", F.row_number().over(w))


def load(raw: DataFrame, rule: LoadRule) -> LoadResult:
    """Lazy load: the loaded table, the rejected rows and a one-row audit."""
    return _load_flagged(_prepared(raw, rule), rule)


def _load_flagged(flagged: DataFrame, rule: LoadRule) -> LoadResult:
    ranked = _ranked(flagged, rule)
    table = ranked.where(F.col("_rank") == 1).select(*rule.names)
    rejects = flagged.where(F.col(REASON).isNotNull())
    rejects = rejects.select(*[c for c in rejects.columns if not c.startswith("_")])
    read = flagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(REASON).isNotNull()).alias("rows_rejected"),
    )
    kept = ranked.agg(
        F.count_if(F.col("_rank") > 1).alias("rows_duplicate"),
        F.count_if(F.col("_rank") == 1).alias("rows_loaded"),
    )
    one = F.lit(1).alias("_one")
    audit = (
        read.select("*", one)
        .join(kept.select("*", one), "_one")
        .select(F.lit(rule.target).alias("table_name"), "rows_read", "rows_rejected", "rows_duplicate", "rows_loaded")
    )
    return LoadResult(rule, table, rejects, audit)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def load_and_write(spark: SparkSession, raw: DataFrame, rule: LoadRule, out_dir: str, parse_once: bool = False) -> LoadResult:
    """Load one table and write it, its quarantine and its audit row under ``out_dir``.

    The table is written by one shuffle job (the key deduplication); the
    quarantine is a narrow filter of the raw rows.  Counts are taken from the
    written outputs, so the audit always reconciles with what was written.

    The job reads its rows several times.  With ``parse_once`` the typed rows are written first
    and read from there, which pays where rows are parsed from text.
    """
    base = out_dir.rstrip("/")
    flagged = _prepared(raw, rule)
    if parse_once:
        write_table(flagged, f"{base}/_typed/{rule.target}")
        flagged = spark.read.parquet(f"{base}/_typed/{rule.target}")
    lazy = _load_flagged(flagged, rule)
    table_path = f"{base}/{rule.target}"
    reject_path = f"{base}/_quarantine/{rule.target}"
    audit_path = f"{base}/_audit/{rule.target}"
    write_table(lazy.rejects, reject_path)
    write_table(lazy.table, table_path)
    table = spark.read.parquet(table_path)
    rejects = spark.read.parquet(reject_path)
    read_n = (flagged if parse_once else raw).count()
    rejected_n = rejects.count()
    loaded_n = table.count()
    audit = spark.createDataFrame(
        [(rule.target, read_n, rejected_n, read_n - rejected_n - loaded_n, loaded_n)],
        "table_name string, rows_read bigint, rows_rejected bigint, rows_duplicate bigint, rows_loaded bigint",
    )
    write_table(audit, audit_path)
    return LoadResult(rule, table, rejects, spark.read.parquet(audit_path))
