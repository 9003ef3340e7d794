"""Working days and retail events checked day by day against a brute-force Python calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions import calendar as cal
from orderlens.plans import calendar_effects as ce

# Published dates of Easter Sunday.
EASTER = {
    2000: dt.date(2000, 4, 23),
    2015: dt.date(2015, 4, 5),
    2016: dt.date(2016, 3, 27),
    2017: dt.date(2017, 4, 16),
    2018: dt.date(2018, 4, 1),
    2019: dt.date(2019, 4, 21),
    2020: dt.date(2020, 4, 12),
    2024: dt.date(2024, 3, 31),
    2025: dt.date(2025, 4, 20),
}
# Published retail event dates in Brazil for the years the checks cover.
EVENTS = {
    "black_friday": [dt.date(2015, 11, 27), dt.date(2016, 11, 25), dt.date(2017, 11, 24), dt.date(2018, 11, 23), dt.date(2019, 11, 29), dt.date(2020, 11, 27)],
    "dia_das_maes": [dt.date(2015, 5, 10), dt.date(2016, 5, 8), dt.date(2017, 5, 14), dt.date(2018, 5, 13), dt.date(2019, 5, 12), dt.date(2020, 5, 10)],
    "dia_dos_pais": [dt.date(2015, 8, 9), dt.date(2016, 8, 14), dt.date(2017, 8, 13), dt.date(2018, 8, 12), dt.date(2019, 8, 11), dt.date(2020, 8, 9)],
}
YEARS = range(2015, 2021)
for _y in YEARS:
    EVENTS.setdefault("dia_do_consumidor", []).append(dt.date(_y, 3, 15))
    EVENTS.setdefault("dia_dos_namorados", []).append(dt.date(_y, 6, 12))
    EVENTS.setdefault("dia_das_criancas", []).append(dt.date(_y, 10, 12))
    EVENTS.setdefault("natal", []).append(dt.date(_y, 12, 25))


def holidays(year):
    fixed = {(1, 1), (4, 21), (5, 1), (9, 7), (10, 12), (11, 2), (11, 15), (12, 25)}
    if year >= 2024:
        fixed.add((11, 20))
    days = {dt.date(year, m, d) for m, d in fixed}
    e = EASTER[year]
    days |= {e + dt.timedelta(days=k) for k in (-48, -47, -2, 60)}
    return days


def brute_business(d):
    hol = holidays(d.year)
    is_bd = d.weekday() < 5 and d not in hol
    count = sum(1 for k in range(1, d.day + 1) if (x := d.replace(day=k)).weekday() < 5 and x not in hol)
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    last = nxt - dt.timedelta(days=1)
    in_month = sum(1 for k in range(1, last.day + 1) if (x := d.replace(day=k)).weekday() < 5 and x not in hol)
    return is_bd, count, in_month


def brute_event(d, window=30):
    best = None
    for name, dates in EVENTS.items():
        for e in dates:
            off = (d - e).days
            key = (abs(off), off)
            if abs(off) <= window and (best is None or key < best[0]):
                best = (key, name, off)
    return (best[1], best[2]) if best else (None, None)


def test_easter_matches_published_dates(spark):
    rows = spark.createDataFrame([(y,) for y in EASTER], "y int").select("y", cal.easter("y").alias("e")).collect()
    assert {r.y: r.e for r in rows} == EASTER


@pytest.fixture(scope="module")
def days(spark):
    start = dt.date(2016, 1, 1)
    dates = [start + dt.timedelta(days=i) for i in range((dt.date(2019, 12, 31) - start).days + 1)]
    # a null date and a repeated date ride along
    return spark.createDataFrame([(d,) for d in dates] + [(None,), (dates[0],)], "d date"), dates


def test_business_days_match_brute_force(days):
    df, dates = days
    got = df.select(
        "d",
        cal.is_business_day("d").alias("bd"),
        cal.business_day_of_month("d").alias("idx"),
        cal.business_days_in_month("d").alias("n"),
    ).collect()
    by_date = {r.d: (r.bd, r.idx, r.n) for r in got if r.d is not None}
    assert len(by_date) == len(dates)
    for d in dates:
        assert by_date[d] == brute_business(d), d
    assert [r for r in got if r.d is None][0].idx is None


def test_nearest_event_matches_brute_force(days):
    df, dates = days
    got = df.select("d", cal.nearest_event("d").alias("ev")).collect()
    for r in got:
        if r.d is None:
            assert r.ev is None
            continue
        want = brute_event(r.d)
        have = (r.ev.event, r.ev.days_to_event) if r.ev is not None else (None, None)
        assert have == want, r.d


def test_tag_business_days_flags_working_days_five_to_nine(spark):
    # made-up orders on 2018-05-07 (4th working day after the 1 May holiday),
    # 2018-05-08 (5th), a Saturday and 2018-05-11 (8th)
    facts = spark.createDataFrame(
        [("a", dt.datetime(2018, 5, 7, 9), 10.0), ("b", dt.datetime(2018, 5, 8, 9), 20.0), ("c", dt.datetime(2018, 5, 12, 9), 5.0), ("d", dt.datetime(2018, 5, 11, 23), 7.0)],
        "order_id string, order_date timestamp_ntz, order_ticket double",
    )
    rows = {r.order_id: r for r in ce.tag_business_days(facts).collect()}
    assert (rows["a"].business_day, rows["a"].business_payday) == (4, False)
    assert (rows["b"].business_day, rows["b"].business_payday) == (5, True)
    assert (rows["c"].is_business_day, rows["c"].business_day, rows["c"].business_payday) == (False, 8, False)
    assert (rows["d"].business_day, rows["d"].business_payday) == (8, True)
    assert rows["a"].business_days_in_month == 21


def test_days_to_event_counts_every_dated_order(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    out = ce.days_to_event(spark, src)
    tagged = ce.tag_events(ce.workspace(spark, src).facts())
    n_tagged = tagged.where(F.col("event").isNotNull()).count()
    assert out.agg(F.sum("n_orders")).first()[0] == n_tagged
    assert out.where(F.abs("days_to_event") > 30).count() == 0
    assert out.groupBy("event", "days_to_event").count().where("count > 1").count() == 0
