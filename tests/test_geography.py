"""Capital/interior tagging and income quintiles on small made-up orders."""

from orderlens.plans import geography as geo


def test_tag_geography_normalises_spelling_and_splits_quintiles(spark):
    # made-up orders, customers and lookups; city and state spelt several ways
    facts = spark.createDataFrame([(f"o{i}",) for i in range(1, 8)], "order_id string")
    orders = spark.createDataFrame(
        [("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "c4"), ("o5", "c5"), ("o6", "c6"), ("o7", "c9")],
        "order_id string, customer_id string",
    )
    customers = spark.createDataFrame(
        [
            ("c1", "São Paulo", "SP"),
            ("c2", "  sao   paulo ", "sp "),
            ("c3", "campinas", "SP"),
            ("c4", "Recife", "PE"),
            ("c5", "olinda", None),
            ("c6", "somewhere", "XX"),
        ],
        "customer_id string, customer_city string, customer_state string",
    )
    capitals = spark.createDataFrame([("SP", "São Paulo"), ("PE", "recife"), ("PE", "recife")], "state string, city string")
    income = spark.createDataFrame(
        [("SP", 5.0), ("PE", 1.0), ("RJ", 4.0), ("BA", 2.0), ("MG", 3.0)], "state string, income double"
    )
    places = geo.order_places(orders, customers)
    rows = {r.order_id: r for r in geo.tag_geography(facts, places, capitals, income).collect()}
    assert [rows[o].urban_class for o in ("o1", "o2", "o3", "o4")] == ["capital", "capital", "interior", "capital"]
    assert rows["o5"].urban_class is None and rows["o6"].urban_class is None and rows["o7"].urban_class is None
    assert (rows["o1"].income_quintile, rows["o2"].income_quintile, rows["o4"].income_quintile) == (5, 5, 1)
    assert rows["o6"].income_quintile is None
    assert len(rows) == 7
    no_income = geo.tag_geography(facts, places, capitals).collect()
    assert all(r.income_quintile is None for r in no_income)


def test_every_order_gets_its_place_from_the_lookups(spark, data_dir):
    from orderlens.plans.context import workspace
    from orderlens.plans.geography import enrich_geography

    src = f"{data_dir}/sf0.001"
    rows = enrich_geography(spark, src).collect()
    assert len({r.order_id for r in rows}) == len(rows) == workspace(spark, src).facts().count()
    assert {"capital", "interior"} <= {r.urban_class for r in rows}
    assert {r.income_quintile for r in rows if r.urban_class} <= {1, 2, 3, 4, 5}
