import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from streamlake.functions import is_decimal, java_split, lenient_date, parse_number, utc_day, utc_floor
from streamlake.functions.text import nfc


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_java_split_golden_cases(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        " ": [],
        "a\tb": ["a\tb"],
        "a \n": ["a", "\n"],
    }
    for text, expected in cases.items():
        assert _one(spark, java_split(F.col("v"), " "), text) == expected, text


def test_java_split_on_tab(spark):
    assert _one(spark, java_split(F.col("v"), "\t"), "d1\ta\t\t2.0\t") == ["d1", "a", "", "2.0"]
    assert _one(spark, java_split(F.col("v"), "\t"), "\t\t") == []


def test_lenient_date_rolls_over(spark):
    cases = {
        "2017-01-01": dt.date(2017, 1, 1),
        "2017-02-30": dt.date(2017, 3, 2),
        "2017-13-01": dt.date(2018, 1, 1),
        "2017-01-00": dt.date(2016, 12, 31),
        "2026-03-00": dt.date(2026, 2, 28),
        "2017-1-5": dt.date(2017, 1, 5),
        "03/02/2026": None,
        "2017-01": None,
        "9999-12-31": dt.date(9999, 12, 31),
        "0-01-01": None,
        "10000-01-01": None,
        "2017-99999999-01": None,
    }
    for text, expected in cases.items():
        assert _one(spark, lenient_date(F.col("v")), text) == expected, text


def test_decimal_text(spark):
    good = ["1", "-2.5", "+.5", "1e3", "1.5E-2", "NaN", "Infinity", "-Infinity", " 7 ", "3."]
    bad = ["x", "1,5", "", "e5", "1e", "--1", "nan", "0x10"]
    for text in good:
        assert _one(spark, is_decimal(F.col("v")), text) is True, text
    for text in bad:
        assert _one(spark, is_decimal(F.col("v")), text) is False, text
    assert _one(spark, parse_number(F.col("v")), " 2.25 ") == 2.25
    assert _one(spark, parse_number(F.col("v")), "1e400") == float("inf")


def test_utc_buckets(spark):
    ts = dt.datetime(2026, 3, 2, 13, 47, 12, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(utc_floor("t", 3600).alias("h"), utc_floor("t", 300).alias("m5"), utc_day("t").alias("d")).first()
    assert row["h"] == dt.datetime(2026, 3, 2, 13, 0)
    assert row["m5"] == dt.datetime(2026, 3, 2, 13, 45)
    assert row["d"] == dt.date(2026, 3, 2)


def test_nfc_equals_the_standard_and_needs_no_python_worker(spark):
    texts = ["e\u0301a", "\u00e9", "\u212b", "\u1112\u1161\u11ab", "\ufb01", "q\u0307\u0323", "a\U0001d15e", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, v string").select("i", nfc("v").alias("r"))
    assert dict(rows.collect()) == {i: t if t is None else unicodedata.normalize("NFC", t) for i, t in enumerate(texts)}
    assert "Python" not in rows._jdf.queryExecution().toString()
