import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from orderlens.llm import pseudonyms


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, original string")
    return [r.text for r in pseudonyms.pseudonymized(df).orderBy("doc_id").collect()]


def test_formats_are_kept(spark):
    # all values are made up for the test
    values = {
        "4111 1111-1111 1111": r"\d{4} \d{4}-\d{4} \d{4}", "4111111111111111": r"\d{16}", "jo.Doe7@mail.example.com": r"[a-z]{2}\.[A-Z][a-z]{2}\d@mail\.example\.com",
        "+1 (663) 555-6869": r"\+1 \(\d{3}\) \d{3}-\d{4}", "10.0.255.3": r"\d+\.\d+\.\d+\.\d+", "2024-02-29": r"\d{4}-\d\d-\d\d", "29.02.2024": r"\d\d\.\d\d\.\d{4}",
    }
    out = replaced(spark, [f"é {v}, then {v}." for v in values])
    for (value, form), text in zip(values.items(), out):
        a, b = re.fullmatch(rf"é ({form}), then ({form})\.", text).groups()
        assert a == b != value
    assert luhn(out[0]) == luhn(out[1].split(",")[0]) is True
    assert all(int(x) < 256 for x in re.findall(r"\d+", out[4]))
    date.fromisoformat(out[5][2:12])


def test_numbers_beside_a_card_stay(spark):
    # all values are made up for the test
    card = "4111111111111111"
    texts = ["{} 12/27", "{} 123", "2 {}", "{} {}", "{} 10.999.0.1", "12345678 {} 1234"]
    alone = replaced(spark, [card])[0]
    assert alone != card and luhn(alone)
    assert replaced(spark, [t.replace("{}", card) for t in texts]) == [t.replace("{}", alone) for t in texts]
    day, address = replaced(spark, ["2024-02-29", "10.0.255.3"])
    assert replaced(spark, [f"{card} 2024-02-29", f"{card} 10.0.255.3"]) == [f"{alone} {day}", f"{alone} {address}"]


def test_other_texts_stay(spark):
    texts = [None, "", "no numbers", "4111111111111112 and 2023-02-29 or 999.1.1.1", "version 2.0.1, 12345", "1234567890123456789012", "a@b @ +1 +", "31/12/1899"]
    assert replaced(spark, texts) == texts
    assert pseudonyms.pseudonymized(spark.createDataFrame([], "text string")).count() == 0


def test_pseudonyms_are_permutations(spark):
    days = [str(date(1900, 1, 1) + timedelta(k)) for k in range(0, 73_049, 37)]
    cards = [f"{k:012d}" for k in range(2000)]
    cards = [c + next(str(d) for d in range(10) if luhn(c + str(d))) for c in cards]
    for values in (days, cards):
        df = spark.createDataFrame([(v,) for v in values], "v string").select(pseudonyms.pseudonym(F.col("v")).alias("p"))
        assert df.distinct().count() == len(values)
