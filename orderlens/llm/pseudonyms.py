"""Personal numbers, dates and addresses in texts, replaced by pseudonyms of the same format.

Each value goes through a keyed Feistel permutation of all values of its format.  Under one
key, equal values get equal pseudonyms in every document, and different ones stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import table

ROUNDS = 8
#: Used where the caller names no key; whoever knows a key can reverse its pseudonyms.
KEY = "orderlens"

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9_.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = r"(?<![\w+])\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}(?![0-9])"
IPV4 = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = r"(?<![\w.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?:/[0-9]{2}/|[.][0-9]{2}[.])[0-9]{4})(?![0-9]|[./-][0-9])"
#: Also the numbers beside a card; which of them are the card is for the Luhn check to tell.
CARD = rf"(?<![\w.-])[0-9](?:(?:-| (?!{IPV4}|{DATE}))?[0-9]){{12,}}+"
#: The first that matches at a place counts.
ANY = "|".join((EMAIL, PHONE, IPV4, DATE, CARD))

#: 1900-01-01 and the number of days from it through 2099; 17 x 4297 = 73,049.
FIRST_DAY, YEARS_HIGH, YEARS_LOW = "1900-01-01", 17, 4297


def _number_feistel(high: Column, low: Column, high_size: int, low_size: int, key: str) -> Column:
    """Permute pairs (high < high_size, low < low_size): in turns, each half is moved on by
    a keyed hash of the other."""

    def step(state: Column, turn: Column) -> Column:
        moved = lambda half: F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(key), turn, half), 256), 1, 12), 16, 10).cast("long")
        even = turn % 2 == 0
        return F.struct(
            F.when(even, (state["high"] + moved(state["low"])) % high_size).otherwise(state["high"]).alias("high"),
            F.when(even, state["low"]).otherwise((state["low"] + moved(state["high"])) % low_size).alias("low"),
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _text_feistel(value: Column, key: str) -> Column:
    """Permute the digits and the letters a-z and A-Z of a text among their own kind; other
    characters stay.  In turns, each half is moved on by a keyed hash of the other."""

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), turn, other), 256)

        def move(char: Column, at: Column) -> Column:
            code = F.ascii(char)
            by = F.conv(F.substring(digest, F.pmod(at * 2, F.lit(62)) + 1, F.lit(4)), 16, 10).cast("int")
            turned = lambda first, size: F.char(F.lit(first) + (code - first + by) % size)
            return (
                F.when(char.between("0", "9"), turned(48, 10)).when(char.between("a", "z"), turned(97, 26))
                .when(char.between("A", "Z"), turned(65, 26)).otherwise(char)
            )

        return F.array_join(F.transform(F.split(half, ""), move), "")

    def step(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        changed = shifted(F.when(even, state["left"]).otherwise(state["right"]), F.when(even, state["right"]).otherwise(state["left"]), turn)
        return F.struct(F.when(even, changed).otherwise(state["left"]).alias("left"), F.when(even, state["right"]).otherwise(changed).alias("right"))

    half = (F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("left"), F.substring(value, half + 1, F.length(value)).alias("right"))
    done = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)
    return F.concat(done["left"], done["right"])


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; from the right, every second digit counts double, the last one if ``doubled``."""

    def add(total: Column, item: Column) -> Column:
        d = item["d"].cast("int") * F.when((item["at"] + doubled) % 2 == 1, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    at = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.alias("d"), i.alias("at")))
    return F.aggregate(at, F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    body = _text_feistel(F.substring(value, F.lit(1), F.length(value) - 1), key + ":card")
    check = (F.lit(10) - _luhn_sum(F.regexp_replace(body, "[ -]", ""), 1) % 10) % 10
    return F.concat(body, check.cast("string"))


def _cards(value: Column, key: str) -> Column:
    """Replace the card numbers among numbers that are parted by blanks or hyphens: from the
    left, the longest run of whole numbers that has 13 to 19 digits and passes the Luhn check."""

    def digits(run: Column) -> Column:
        return F.regexp_replace(run, "[ -]", "")

    def card_at(groups: Column, at: Column) -> Column:
        """The number of groups of the card that starts at ``at``, or null."""
        sizes = F.sequence(F.least(F.lit(19), F.size(groups) - at + 1), F.lit(1), F.lit(-1))
        runs = F.transform(sizes, lambda n: F.struct(n.alias("n"), digits(F.array_join(F.slice(groups, at, n), "")).alias("digits")))
        fits = F.filter(runs, lambda r: F.length(r["digits"]).between(13, 19))
        return F.get(F.filter(fits, lambda r: _luhn_sum(r["digits"], 0) % 10 == 0), F.lit(0))["n"]

    def step(state: Column, item: Column) -> Column:
        taken = item["at"] < state["next"]
        return F.struct(
            F.when(taken, state["next"]).otherwise(item["at"] + F.coalesce(item["n"], F.lit(1))).alias("next"),
            F.when(taken, state["runs"]).otherwise(F.concat(state["runs"], F.array(item))).alias("runs"),
        )

    def replaced(groups: Column) -> Column:
        items = F.transform(F.sequence(F.lit(1), F.size(groups)), lambda at: F.struct(at.alias("at"), card_at(groups, at).alias("n")))
        start = F.struct(F.lit(1).alias("next"), F.filter(items, lambda _: F.lit(False)).alias("runs"))
        runs = F.aggregate(items, start, step)["runs"]
        texts = F.transform(runs, lambda r: F.struct(
            r["n"].isNotNull().alias("card"), F.array_join(F.slice(groups, r["at"], F.coalesce(r["n"], F.lit(1))), "").alias("run")
        ))
        parts = F.transform(texts, lambda r: F.struct(
            r["card"].alias("card"), F.regexp_extract(r["run"], "^[ -]?", 0).alias("lead"), F.regexp_extract(r["run"], "[0-9].*", 0).alias("run")
        ))
        return F.array_join(F.transform(parts, lambda r: F.concat(r["lead"], F.when(r["card"], _card(r["run"], key)).otherwise(r["run"]))), "")

    groups = F.regexp_extract_all(value, F.lit("[ -]?[0-9]+"), F.lit(0))
    return F.get(F.transform(F.array(groups), replaced), F.lit(0))


def _address(value: Column, key: str) -> Column:
    part = lambda k: F.split(value, r"\.")[k].cast("int")
    moved = _number_feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), 65536, 65536, key + ":ip")
    octets = [F.floor(moved["high"] / 256), moved["high"] % 256, F.floor(moved["low"] / 256), moved["low"] % 256]
    valid = F.greatest(*(part(k) for k in range(4))) < 256
    return F.when(valid, F.concat_ws(".", *(o.cast("string") for o in octets))).otherwise(value)


def _date(value: Column, form: str, key: str) -> Column:
    day = F.try_to_timestamp(value, F.lit(form)).cast("date")
    number = F.datediff(day, F.lit(FIRST_DAY))
    moved = _number_feistel(F.floor(number / YEARS_LOW), number % YEARS_LOW, YEARS_HIGH, YEARS_LOW, key + ":date")
    pseudonym = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["high"] * YEARS_LOW + moved["low"]).cast("int"))
    return F.when(number.between(0, YEARS_HIGH * YEARS_LOW - 1), F.date_format(pseudonym, form)).otherwise(value)


def pseudonym(value: Column, key: str = KEY) -> Column:
    """The pseudonym of one matched value; a value that its format's check rejects stays.

    Card numbers must pass the Luhn check and their pseudonyms do too; address parts are
    below 256; dates exist and lie in 1900 to 2099.  Of a phone number the country code
    stays, of an email address the domain.
    """
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[^0-9])|^\+[0-9]", 0)
    at = F.instr(value, "@")
    return (
        F.when(at > 0, F.concat(_text_feistel(F.substring(value, F.lit(1), at - 1), key + ":email"), F.substring(value, at, F.length(value))))
        .when(value.startswith("+"), F.concat(country, _text_feistel(F.substring(value, F.length(country) + 1, F.length(value)), key + ":phone")))
        .when(value.rlike(r"^([0-9]+\.){3}[0-9]+$"), _address(value, key))
        .when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _date(value, "yyyy-MM-dd", key))
        .when(value.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), _date(value, "dd/MM/yyyy", key))
        .when(value.rlike(r"^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$"), _date(value, "dd.MM.yyyy", key))
        .otherwise(_cards(value, key))
    )


def pseudonymized(docs: DataFrame, text_col: str = "text", key: str = KEY) -> DataFrame:
    """``docs`` with the values in ``text_col`` replaced, in place and without a shuffle.

    All other columns and characters stay, and so does the length of the text but for the
    digits of network addresses.  Null texts stay null.
    """
    text = F.col(text_col)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    joined = F.array_join(F.zip_with(F.split(text, ANY, -1), found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@]") & text.rlike(ANY), joined).otherwise(text))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text with pseudonyms, changed) of all documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.col("text").alias("original"))
    return pseudonymized(docs).select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal values."""
    return pseudonymized(docs)
