import datetime as dt

import pytest

from orderlens.functions import calendar as cal
from orderlens.operators import facts

T = dt.datetime(2018, 5, 7, 14, 0)


@pytest.fixture()
def tables(spark):
    # made-up orders, items, customers, products and payments exercising each item rule
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", T), ("o2", "c1", "canceled", T), ("o3", "c2", "delivered", T), ("o4", "c2", "delivered", None)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )
    customers = spark.createDataFrame([("c1", "u1", "SP"), ("c2", "u2", "RJ")], "customer_id string, customer_unique_id string, customer_state string")
    products = spark.createDataFrame([("p1", "cama"), ("p2", "mesa"), ("p3", None)], "product_id string, product_category_name string")
    translation = spark.createDataFrame([("cama", "bed"), ("mesa", "table")], "product_category_name string, product_category_name_english string")
    items = spark.createDataFrame(
        [
            ("o1", 1, "p1", 6000.0, 10.0),
            ("o1", 2, "p2", 7000.0, 5.0),
            ("o1", 3, "p1", 10001.0, 1.0),
            ("o1", 4, "p1", 0.0, 1.0),
            ("o2", 1, "p1", 50.0, 5.0),
            ("o3", 1, "p1", 10.0, 30.0),
            ("o3", 2, "p3", 5.0, 0.0),
            ("o4", 1, "p2", 20.0, None),
            ("o4", 2, "p2", 20.0, 0.0),
            ("o9", 1, "p1", 1.0, 0.0),
        ],
        "order_id string, order_item_id int, product_id string, price double, freight_value double",
    )
    payments = spark.createDataFrame(
        [("o1", 1, "voucher", 1, 50.0), ("o1", 2, "boleto", 3, 10.0), ("o1", 3, "boleto", 2, 5.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    )
    return items, orders, customers, products, translation, payments


def test_order_facts_rules(tables):
    f = {r.order_id: r for r in facts.order_facts(*tables).collect()}
    assert set(f) == {"o1", "o3", "o4"}
    assert f["o1"].order_ticket == 13000.0 and f["o1"].n_items == 2
    assert f["o1"].product_category == "bed"  # bed and table tie once each: the smaller name
    assert f["o1"].payment_type == "boleto" and f["o1"].payment_installments == pytest.approx(2.0)
    assert f["o1"].payment_value == 65.0
    assert f["o3"].order_ticket == 10.0 and f["o3"].freight_ratio == 1.0
    assert f["o4"].order_date is None and f["o4"].payment_type is None


def test_order_facts_all_counts_uncategorised_items(tables):
    items, _, _, products, translation, _ = tables
    f = {r.order_id: r for r in facts.order_facts_all(items, products, translation).collect()}
    assert f["o2"].order_ticket == 50.0  # any status
    assert f["o3"].order_ticket == 15.0 and f["o3"].n_items == 2
    assert f["o4"].order_ticket == 40.0 and f["o4"].freight_value == 0.0  # null freight is left out of the sum
    assert f["o9"].order_ticket == 1.0  # orphan order ids count


def test_payment_rollup(tables):
    r = {x.order_id: x for x in facts.payment_rollup(tables[5]).collect()}
    assert r["o1"].n_payments == 3 and r["o1"].payment_type == "boleto"


def test_quality_funnel_grains(tables):
    items, orders, customers, products, translation, payments = tables
    staged = facts.item_stages(items, orders, customers, products, translation)
    fa = facts.order_facts(*tables)
    rows = {r.stage: r for r in facts.quality_funnel(staged, orders, fa).collect()}
    assert rows["items_loaded"].rows == 10 and rows["items_with_order"].rows == 9
    assert rows["items_delivered"].rows == 8
    assert rows["items_in_range"].rows == 5 and rows["items_categorised"].rows == 4
    assert rows["orders_final"].rows == 3 and rows["orders_final"].grain == "order"
    assert rows["orders_delivered"].retention == pytest.approx(0.75)


def test_calendar_features(spark):
    days = [dt.datetime(2018, 3, d, h) for d, h in [(4, 5), (5, 6), (9, 11), (10, 12), (10, 17), (10, 18)]]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    got = df.select(cal.post_salary("ts").alias("p"), cal.time_slot("ts").alias("s")).collect()
    assert [r.p for r in got] == [0, 1, 1, 0, 0, 0]
    assert [r.s for r in got] == ["Madrugada", "Manhã", "Manhã", "Tarde", "Tarde", "Noite"]
    seasons = [dt.datetime(2018, 4, 27), dt.datetime(2018, 4, 28), dt.datetime(2018, 5, 8), dt.datetime(2018, 5, 9)]
    df = spark.createDataFrame([(d, s) for d, s in zip(seasons, ["XX", "SP", "sp", None])], "ts timestamp_ntz, st string")
    got = df.select(cal.season("ts").alias("season"), cal.region("st").alias("region")).collect()
    assert [r.season for r in got] == ["normal", "dia_das_maes", "dia_das_maes", "normal"]
    assert [r.region for r in got] == ["Outros", "Sudeste", "Outros", "Outros"]
    df = spark.createDataFrame([(0.0, 10.0), (30.0, 10.0), (None, 10.0)], "f double, t double")
    assert [r.r for r in df.select(cal.freight_ratio("f", "t").alias("r")).collect()] == [0.0, 1.0, None]
    wk = spark.createDataFrame([(dt.datetime(2018, 3, 3),), (dt.datetime(2018, 3, 5),)], "ts timestamp_ntz")
    assert [r.w for r in wk.select(cal.weekday("ts").alias("w")).collect()] == [5, 0]
