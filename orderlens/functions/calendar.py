"""Calendar, region and band features as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brazilian states of each macro-region; any other code maps to OTHER_REGION.
REGIONS = {
    "Norte": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MT", "MS"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}
OTHER_REGION = "Outros"

# Commercial holiday windows (inclusive month-day ranges, every year) and the
# label of the remaining days.  Listed in the order analyses report them.
SEASONS = [
    ("dia_das_maes", (4, 28), (5, 8)),
    ("dia_dos_pais", (8, 2), (8, 12)),
    ("dia_das_criancas", (10, 2), (10, 12)),
    ("natal", (12, 15), (12, 25)),
]
NORMAL_SEASON = "normal"
HOLIDAYS = [name for name, _, _ in SEASONS]
ALL_SEASONS = HOLIDAYS + [NORMAL_SEASON]

# Four six-hour slots of the day, in day order.
TIME_SLOTS = ["Madrugada", "Manhã", "Tarde", "Noite"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(ts) -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(_c(ts))


def is_weekend(ts) -> Column:
    ts = _c(ts)
    return F.when(ts.isNull(), None).otherwise((F.weekday(ts) >= 5).cast("int"))


def post_salary(ts, first: int = 5, last: int = 9) -> Column:
    """1 on calendar days first..last of the month (the days after payday)."""
    ts = _c(ts)
    return F.when(ts.isNull(), None).otherwise(F.dayofmonth(ts).between(first, last).cast("int"))


def time_slot(ts) -> Column:
    h = F.hour(_c(ts))
    return (
        F.when(h.isNull(), None)
        .when(h <= 5, TIME_SLOTS[0])
        .when(h <= 11, TIME_SLOTS[1])
        .when(h <= 17, TIME_SLOTS[2])
        .otherwise(TIME_SLOTS[3])
    )


def slot3(ts) -> Column:
    """Eight three-hour slots numbered 0 to 7."""
    return F.floor(F.hour(_c(ts)) / 3).cast("int")


def region(state) -> Column:
    """Macro-region of a state code (exact, case-sensitive); unknown codes give 'Outros'."""
    state = _c(state)
    expr = None
    for name, codes in REGIONS.items():
        cond = state.isin(codes)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHER_REGION)


def season(ts, seasons=SEASONS) -> Column:
    """Holiday window of a timestamp by month-day, or 'normal'; a later window wins an overlap."""
    ts = _c(ts)
    md = F.month(ts) * 100 + F.dayofmonth(ts)
    expr = F.when(ts.isNull(), None)
    for name, lo, hi in reversed(seasons):
        expr = expr.when(md.between(lo[0] * 100 + lo[1], hi[0] * 100 + hi[1]), name)
    return expr.otherwise(NORMAL_SEASON)


def freight_ratio(freight, ticket) -> Column:
    """freight / ticket clipped to [0, 1]; null when either side is null or the ticket is 0."""
    r = F.try_divide(_c(freight).cast("double"), _c(ticket).cast("double"))
    return F.when(r.isNull(), None).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), r)))


def ordinal(col, levels) -> Column:
    """Position of a value in a fixed list (0-based), null when absent."""
    col = _c(col)
    expr = F.when(col.isNull(), None)
    for i, v in enumerate(levels):
        expr = expr.when(col == F.lit(v), i)
    return expr


# --------------------------------------------------------------------------- working days


def _div(a, b: int) -> Column:
    """Integer division of non-negative integer columns."""
    return F.floor(a / F.lit(b)).cast("int")


def easter(year) -> Column:
    """Date of Western Easter Sunday in ``year`` (Gregorian computus, Meeus/Jones/Butcher)."""
    y = _c(year).cast("int")
    a = F.pmod(y, F.lit(19))
    b, c = _div(y, 100), F.pmod(y, F.lit(100))
    d, e = _div(b, 4), F.pmod(b, F.lit(4))
    f = _div(b + 8, 25)
    g = _div(b - f + 1, 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i, k = _div(c, 4), F.pmod(c, F.lit(4))
    ll = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = _div(a + 11 * h + 22 * ll, 451)
    t = h + ll - 7 * m + 114
    return F.make_date(y, _div(t, 31), F.pmod(t, F.lit(31)) + 1)


# Brazilian national holidays on fixed dates: (month, day, name, first year observed).
FIXED_HOLIDAYS = [
    (1, 1, "confraternizacao_universal", None),
    (4, 21, "tiradentes", None),
    (5, 1, "dia_do_trabalho", None),
    (9, 7, "independencia", None),
    (10, 12, "nossa_senhora_aparecida", None),
    (11, 2, "finados", None),
    (11, 15, "proclamacao_da_republica", None),
    (11, 20, "consciencia_negra", 2024),
    (12, 25, "natal", None),
]
# Days off that move with Easter: (days from Easter Sunday, name).  Carnival and
# Corpus Christi are optional points nationally but closed for most business.
EASTER_HOLIDAYS = [
    (-48, "carnaval_segunda"),
    (-47, "carnaval_terca"),
    (-2, "sexta_feira_santa"),
    (60, "corpus_christi"),
]


def national_holidays(year) -> Column:
    """Array of the distinct national holiday dates of ``year``."""
    y = _c(year).cast("int")
    days = []
    for month, day, _, since in FIXED_HOLIDAYS:
        dt = F.make_date(y, F.lit(month), F.lit(day))
        days.append(dt if since is None else F.when(y >= since, dt))
    e = easter(y)
    days += [F.date_add(e, off) for off, _ in EASTER_HOLIDAYS]
    return F.array_distinct(F.array_compact(F.array(*days)))


def _weekdays_in_first_days(first_of_month: Column, n: Column) -> Column:
    """Number of Monday-to-Friday dates among the first ``n`` days of a month."""
    w1 = F.weekday(first_of_month)
    rem = F.pmod(n, F.lit(7))
    partial = sum(F.when((F.lit(i) < rem) & (F.pmod(w1 + i, F.lit(7)) < 5), 1).otherwise(0) for i in range(7))
    return 5 * _div(n, 7) + partial


def _holidays_on_weekdays_upto(holidays: Column, d: Column) -> Column:
    """Holidays in the month of ``d``, on or before it, that fall on Monday to Friday."""
    return F.size(
        F.filter(
            holidays,
            lambda h: (F.month(h) == F.month(d)) & (F.dayofmonth(h) <= F.dayofmonth(d)) & (F.weekday(h) < 5),
        )
    )


def is_business_day(ts) -> Column:
    """True on Monday to Friday dates that are no national holiday."""
    d = F.to_date(_c(ts))
    return (F.weekday(d) < 5) & ~F.array_contains(national_holidays(F.year(d)), d)


def business_day_of_month(ts) -> Column:
    """Working days of the month up to and including the date (a weekend or holiday
    carries the number of the working day before it; 0 before the first one)."""
    d = F.to_date(_c(ts))
    first = F.trunc(d, "month")
    hol = national_holidays(F.year(d))
    return (_weekdays_in_first_days(first, F.dayofmonth(d)) - _holidays_on_weekdays_upto(hol, d)).cast("int")


def business_days_in_month(ts) -> Column:
    return business_day_of_month(F.last_day(F.to_date(_c(ts))))


# --------------------------------------------------------------------------- commercial events


def _nth_weekday(year: Column, month: int, weekday_: int, nth: int) -> Column:
    """Date of the ``nth`` given weekday (Monday = 0) of a month."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    return F.date_add(first, F.pmod(F.lit(weekday_) - F.weekday(first), F.lit(7)) + 7 * (nth - 1))


# Brazilian retail calendar: name and date rule of each event, in calendar order.
COMMERCIAL_EVENTS = [
    ("dia_do_consumidor", lambda y: F.make_date(y, F.lit(3), F.lit(15))),
    ("dia_das_maes", lambda y: _nth_weekday(y, 5, 6, 2)),  # second Sunday of May
    ("dia_dos_namorados", lambda y: F.make_date(y, F.lit(6), F.lit(12))),
    ("dia_dos_pais", lambda y: _nth_weekday(y, 8, 6, 2)),  # second Sunday of August
    ("dia_das_criancas", lambda y: F.make_date(y, F.lit(10), F.lit(12))),
    ("black_friday", lambda y: F.date_add(_nth_weekday(y, 11, 3, 4), 1)),  # day after the fourth Thursday of November
    ("natal", lambda y: F.make_date(y, F.lit(12), F.lit(25))),
]
EVENT_NAMES = [name for name, _ in COMMERCIAL_EVENTS]


def nearest_event(ts, window: int = 30, names=EVENT_NAMES) -> Column:
    """Struct (days_to_event, event, event_date) of the commercial event in ``names`` closest to the date.

    ``days_to_event`` is date minus event date: negative before the event, 0 on
    its day.  Events of the previous, same and next year are candidates, so
    late-December and early-January dates see across the year end.  Equal
    distances go to the coming event.  Null beyond ``window`` days.
    """
    d = F.to_date(_c(ts))
    y = F.year(d)
    cands = []
    for dy in (-1, 0, 1):
        for name, rule in COMMERCIAL_EVENTS:
            if name not in names:
                continue
            ed = rule(y + dy)
            off = F.datediff(d, ed)
            cands.append(F.struct(F.abs(off).alias("dist"), off.alias("days_to_event"), F.lit(name).alias("event"), ed.alias("event_date")))
    return F.array_min(F.filter(F.array(*cands), lambda s: s["dist"] <= window)).dropFields("dist")
