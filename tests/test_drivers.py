import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.operators.regression import least_squares
from orderlens.plans.drivers import driver_model


def test_equals_a_direct_solution_without_the_dependent_term(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(50, 3, 400), rng.integers(0, 2, 400).astype(float)
    y = 3 + 0.02 * a - b + rng.normal(0, 0.1, 400)
    table = spark.createDataFrame([tuple(map(float, r)) for r in zip(a, b, 2 * a - 3 * b + 1, a * a, y)], "a double, b double, c double, d double, y double")
    terms = {c: F.col(c) for c in "abcd"}
    out = {r.term: r for r in least_squares(table, terms, F.col("y")).collect()}
    x = np.column_stack([np.ones(400), a, b, a * a])
    beta, (rss,), *_ = np.linalg.lstsq(x, y, rcond=None)
    error = np.sqrt(rss / 396 * np.diag(np.linalg.inv(x.T @ x)))
    for term, coefficient, std in zip(("intercept", "a", "b", "d"), beta, error):
        r = out[term]
        assert (r.coefficient, r.std_error) == (pytest.approx(coefficient, rel=1e-5), pytest.approx(std, rel=1e-5))
        assert r.significant == (abs(coefficient / std) > 1.966)
        assert (r.n, r.r_squared) == (400, pytest.approx(1 - rss / ((y - y.mean()) ** 2).sum()))
    assert tuple(out["c"])[2:6] == (None,) * 4 and out["c"].position == 4


def test_no_spare_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0)], "a double, y double")
    out = least_squares(table, {"a": F.col("a")}, F.col("y")).orderBy("position").collect()
    assert [(r.coefficient, r.std_error, r.significant) for r in out] == [(pytest.approx(-1), None, None), (pytest.approx(3), None, None)]
    assert [r.coefficient for r in least_squares(table.limit(0), {"a": F.col("a")}, F.col("y")).collect()] == [None, None]


def test_terms_of_the_driver_model(spark):
    rng = np.random.default_rng(2)
    day = datetime.datetime(2018, 1, 1)
    rows = [
        (float(rng.uniform(5, 500)), int(rng.integers(1, 4)), float(rng.uniform(0, 1)), str(rng.choice(["credit_card", "boleto"])), f"cat{rng.integers(0, 12):02}",
         day + datetime.timedelta(hours=int(rng.integers(0, 9000))), str(rng.choice(["SP", "BA", "XX"])))
        for _ in range(600)
    ] + [(9.0, 1, 0.1, None, "cat00", day, "SP"), (9.0, 1, 0.1, "boleto", "cat00", None, "SP")]
    orders = spark.createDataFrame(rows, "order_ticket double, n_items long, freight_ratio double, payment_type string, product_category string, order_date timestamp_ntz, customer_state string")
    out = driver_model(orders).orderBy("position").collect()
    terms = [r.term for r in out]
    assert terms[:7] == ["intercept", "n_items", "freight_ratio", "post_salary", "is_weekend", "region=Nordeste", "region=Outros"]
    assert {t for t in terms if t.startswith("season=")} <= {f"season={h}" for h in cal.HOLIDAYS}
    assert sum(t.startswith("category=") for t in terms) == 10 and "payment_type=boleto" in terms
    assert {r.n for r in out} == {600} and all(r.std_error is not None for r in out)
