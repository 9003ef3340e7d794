import os
import tempfile

from orderlens.plans.context import workspace
from orderlens.streaming.daily_orders import run_daily_orders
from orderlens.streaming.items_stream import load_items_stream, stream_ingest_items


def test_item_stream_equals_batch_load_and_survives_a_rerun(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = load_items_stream(spark, src, out)
    batch = workspace(spark, src).table("order_items")
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    again = load_items_stream(spark, src, out)  # a restart on the same checkpoint adds nothing
    assert again.count() == first.count()


def test_daily_orders_count_each_order_once(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    daily = run_daily_orders(spark, src, out)
    raw = spark.read.parquet(os.path.join(src, "purchases.parquet"))
    firsts = raw.where("order_id is not null").groupBy("order_id").agg({"order_purchase_timestamp": "min"})
    total = sum(r.n_orders for r in daily.collect())
    assert total <= firsts.count()
    assert all(0.0 <= r.delivered_share <= 1.0 for r in daily.collect())
    again = run_daily_orders(spark, src, out)
    assert sum(r.n_orders for r in again.collect()) == total


def _write_items(folder, name, rows, mtime):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema(
        [
            ("order_id", pa.string()),
            ("order_item_id", pa.int32()),
            ("product_id", pa.string()),
            ("seller_id", pa.string()),
            ("shipping_limit_date", pa.timestamp("us")),
            ("price", pa.float64()),
            ("freight_value", pa.float64()),
            ("ingested_at", pa.timestamp("us")),
        ]
    )
    t = dt.datetime(2018, 1, 1)
    cols = list(zip(*[(o, i, "p", "s", t, price, 1.0, t + dt.timedelta(hours=h)) for o, i, price, h in rows]))
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema), path)
    os.utime(path, (mtime, mtime))


def test_item_stream_keeps_first_arrival_across_batches_and_restarts(spark):
    # made-up item files, one per micro-batch: (order_id, order_item_id, price, hours after midnight)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    items = os.path.join(src, "purchase_items.parquet")
    os.makedirs(items)
    _write_items(items, "part-1.parquet", [("o1", 1, 10.0, 2), ("o1", 1, 11.0, 1), ("o2", 1, 5.0, 0), (None, 1, 3.0, 0), ("o3", None, 3.0, 0)], 1_000_000)
    _write_items(items, "part-2.parquet", [("o1", 1, 99.0, -5), ("o2", 2, 7.0, 3)], 1_000_100)
    _write_items(items, "part-3.parquet", [("o2", 1, 6.0, 9), ("o4", 1, 1.0, 9)], 1_000_200)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def loaded():
        return sorted((r.order_id, r.order_item_id, r.price) for r in load_items_stream(spark, src, out, files_per_batch=1).collect())

    want = [("o1", 1, 11.0), ("o2", 1, 5.0), ("o2", 2, 7.0), ("o4", 1, 1.0)]
    assert loaded() == want
    assert spark.read.parquet(os.path.join(out, "_quarantine", "order_items")).count() == 2
    assert loaded() == want  # a restart with no new files adds nothing
    _write_items(items, "part-4.parquet", [("o1", 1, 50.0, 20), ("o5", 1, 2.0, 20)], 1_000_300)
    assert loaded() == want + [("o5", 1, 2.0)]


def test_item_stream_of_a_source_resumes_where_the_last_run_ended(spark):
    # made-up item files that arrive between two runs
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    items = os.path.join(src, "purchase_items.parquet")
    os.makedirs(items)
    _write_items(items, "part-1.parquet", [("o1", 1, 10.0, 2)], 1_000_000)
    assert [r.price for r in stream_ingest_items(spark, src).collect()] == [10.0]
    _write_items(items, "part-1.parquet", [("o3", 1, 1.0, 2)], 1_000_000)  # would show if the file were read again
    _write_items(items, "part-2.parquet", [("o1", 1, 99.0, -5), ("o2", 1, 7.0, 3)], 1_000_100)
    assert sorted(r.price for r in stream_ingest_items(spark, src).collect()) == [7.0, 10.0]


def test_item_stream_of_a_source_reads_a_rewritten_extract(spark):
    # made-up items: the extract is one file, which the next delivery replaces
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(f"o{k}", 1, float(k), 0) for k in range(300)]
    for n, mtime in ((100, 1_000_000), (300, 1_000_100), (300, 1_000_100), (50, 1_000_200)):
        _write_items(src, "purchase_items.parquet", rows[:n], mtime)
        assert stream_ingest_items(spark, src).count() == n
