"""Plan shapes the jobs rely on at scale: pruned and filtered scans, no shuffle where none is needed."""

import contextlib
import io
import os

from orderlens.plans import calendar_effects, distribution


def _formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_midranks_scan_reads_two_columns_with_the_null_filter_pushed(spark, data_dir):
    plan = _formatted(distribution.ticket_midranks(spark, os.path.join(data_dir, "sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for line in schemas:
        fields = line.split("struct<", 1)[1].rstrip(">").split(",")
        assert {f.split(":")[0] for f in fields} <= {"order_id", "order_ticket"}, line
    assert "IsNotNull(order_ticket)" in plan


def test_calendar_tagging_is_a_projection(spark, data_dir):
    plan = _formatted(calendar_effects.business_day_index(spark, os.path.join(data_dir, "sf0.001")))
    physical = plan.split("== Physical Plan ==", 1)[1].split("\n\n", 1)[0]
    assert "Exchange" not in physical and "Join" not in physical, physical
