import datetime as dt

from pyspark.sql import functions as F

from orderlens.sources import ingest
from orderlens.sources.rules import CATEGORY_TRANSLATION, ORDER_ITEMS, PRODUCTS

T0 = dt.datetime(2018, 1, 1)

PRODUCT_SCHEMA = (
    "product_id string, product_category_name string, product_name_lenght string, product_description_lenght string, "
    "product_photos_qty string, product_weight_g string, product_length_cm string, product_height_cm string, "
    "product_width_cm string, ingested_at timestamp_ntz"
)


def _product(pid, weight, minutes, cat="cama_lencois"):
    return (pid, cat, "10", "200", "1", weight, "20", "10", "15", T0 + dt.timedelta(minutes=minutes))


def test_product_measures_parse_or_reject(spark):
    # made-up product rows covering each measure format
    rows = [
        _product("p1", "40", 0),
        _product("p2", "40.0", 0),
        _product("p3", "", 0),
        _product("p4", None, 0),
        _product("p5", "3000000000", 0),
        _product("p6", "abc", 0),
        _product("p7", "12,5", 0),
        _product("p8", " 7 ", 0),
        _product(None, "1", 0),
    ]
    res = ingest.load(spark.createDataFrame(rows, PRODUCT_SCHEMA), PRODUCTS)
    loaded = {r.product_id: r.product_weight_g for r in res.table.collect()}
    assert loaded == {"p1": 40, "p2": 40, "p3": None, "p4": None, "p8": 7}
    rejects = {r.product_id: (r.reject_column, r.reject_reason) for r in res.rejects.collect()}
    assert rejects["p5"] == ("product_weight_g", "out_of_int_range")
    assert rejects["p6"] == ("product_weight_g", "not_an_integer")
    assert rejects["p7"] == ("product_weight_g", "not_an_integer")
    assert rejects[None] == ("product_id", "missing_key")
    a = res.audit.collect()[0]
    assert (a.rows_read, a.rows_rejected, a.rows_duplicate, a.rows_loaded) == (9, 4, 0, 5)


def test_first_valid_arrival_wins(spark):
    # made-up rows: an invalid first arrival, then two valid ones for the same product
    rows = [_product("p1", "junk", 0), _product("p1", "10", 5), _product("p1", "20", 9), _product("p1", "10", 5)]
    res = ingest.load(spark.createDataFrame(rows, PRODUCT_SCHEMA), PRODUCTS)
    assert [r.product_weight_g for r in res.table.collect()] == [10]
    a = res.audit.collect()[0]
    assert a.rows_read == a.rows_rejected + a.rows_duplicate + a.rows_loaded == 4
    assert (a.rows_rejected, a.rows_duplicate) == (1, 2)


def test_items_keep_first_price(spark):
    schema = (
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "price double, freight_value double, ingested_at timestamp_ntz"
    )
    # made-up item rows: a later row repeats the key with another price; a negative price loads as is
    rows = [
        ("o1", 1, "p", "s", T0, 10.0, 1.0, T0 + dt.timedelta(days=3)),
        ("o1", 1, "p", "s", T0, 99.0, 1.0, T0 + dt.timedelta(days=9)),
        ("o2", 1, "p", "s", T0, -5.0, None, T0),
        ("o3", None, "p", "s", T0, 1.0, 1.0, T0),
    ]
    res = ingest.load(spark.createDataFrame(rows, schema), ORDER_ITEMS)
    got = {(r.order_id, r.order_item_id): r.price for r in res.table.collect()}
    assert got == {("o1", 1): 10.0, ("o2", 1): -5.0}


def test_translation_first_in_file_order(spark):
    rows = [("a", "first"), ("b", "x"), ("a", "second"), ("b", "x")]
    df = spark.createDataFrame(rows, "product_category_name string, product_category_name_english string").coalesce(1)
    res = ingest.load(df, CATEGORY_TRANSLATION)
    assert {r.product_category_name: r.product_category_name_english for r in res.table.collect()} == {"a": "first", "b": "x"}


def test_load_and_write_reconciles(spark, tmp_path):
    rows = [_product("p1", "1", 0), _product("p1", "1", 0), _product("p2", "x", 0), _product("p3", "3", 1)]
    out = str(tmp_path / "tables")
    res = ingest.load_and_write(spark, spark.createDataFrame(rows, PRODUCT_SCHEMA), PRODUCTS, out)
    a = res.audit.collect()[0]
    assert (a.rows_read, a.rows_rejected, a.rows_duplicate, a.rows_loaded) == (4, 1, 1, 2)
    assert spark.read.parquet(f"{out}/products").count() == 2
    assert spark.read.parquet(f"{out}/_quarantine/products").where(F.col("reject_column") == "product_weight_g").count() == 1


def test_load_all_tables_fills_the_workspace_and_reconciles(spark, data_dir):
    import os

    from orderlens.plans import loading
    from orderlens.plans.context import workspace
    from orderlens.sources.rules import ALL_RULES

    src = os.path.join(data_dir, "odd")
    audit = {r.table_name: r for r in loading.load_all_tables(spark, src).collect()}
    assert [r.target for r in ALL_RULES] == list(audit)
    for r in audit.values():
        assert r.rows_read == r.rows_rejected + r.rows_duplicate + r.rows_loaded
    ws = workspace(spark, src)
    # later jobs start from the loaded tables instead of loading again
    assert set(ws._loaded) == set(audit)
    assert ws.table("orders").count() == audit["orders"].rows_loaded


def test_rows_parsed_once(spark, tmp_path):
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    rule = CATEGORY_TRANSLATION
    rows = [("a", "x"), ("a", "y"), (None, "z"), ("b", "w")]
    raw = spark.createDataFrame(rows, "product_category_name string, product_category_name_english string").coalesce(1)
    res = ingest.load_and_write(spark, raw.mapInArrow(counted, raw.schema), rule, str(tmp_path), parse_once=True)
    assert sorted(map(tuple, res.table.collect())) == [("a", "x"), ("b", "w")]
    assert tuple(res.audit.first()) == ("category_translation", 4, 1, 1, 2)
    assert parsed.value == len(rows)
