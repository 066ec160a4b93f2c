import datetime as dt

from pyspark.sql import functions as F

from martkit.functions import cleanse as c
from martkit.operators.relational import fill_missing


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_line_codes(spark):
    out = _one(spark, ["r ", "X", "", None, " m", "t"], "v string", c.decode_code("v", c.PRODUCT_LINE_CODES))
    assert out == ["Road", "n/a", "n/a", "n/a", "Mountain", "Touring"]


def test_gender_spellings(spark):
    out = _one(spark, ["Male", " m ", "MALE", "female", None, "F", "x"], "v string", c.decode_code("v", c.GENDER_SPELLINGS))
    assert out == ["Male", "Male", "Male", "Female", "n/a", "Female", "n/a"]


def test_countries(spark):
    out = _one(spark, ["de", " USA", "  ", None, " France ", "United States", "Österreich"], "v string", c.normalize_country("v"))
    assert out == ["Germany", "United States", "n/a", "n/a", "France", "United States", "Österreich"]


def test_product_key_split(spark):
    df = spark.createDataFrame([("AA-BB-XY-100",), ("AB",), (None,)], "k string")
    rows = df.select(c.split_category_id("k"), c.split_product_number("k")).collect()
    assert [tuple(r) for r in rows] == [("AA_BB", "XY-100"), ("AB", ""), (None, None)]


def test_int_dates(spark):
    out = _one(spark, [20230228, 0, 5489, 202302281, None, 20230230, 20240229, -20230101], "v bigint", c.parse_int_date("v"))
    assert out == [dt.date(2023, 2, 28), None, None, None, None, None, dt.date(2024, 2, 29), None]


def test_prefix_separators_and_future_dates(spark):
    assert _one(spark, ["NASK001", "KNAS1", "nasK2"], "v string", c.strip_prefix("v", "NAS")) == ["K001", "KNAS1", "K2"]
    assert _one(spark, ["K-0-01"], "v string", c.remove_chars("v", "-")) == ["K001"]
    as_of = dt.date(2025, 1, 1)
    dates = [as_of + dt.timedelta(days=1), as_of, dt.date(1900, 1, 1), None]
    assert _one(spark, dates, "v date", c.null_after("v", as_of)) == [None, as_of, dt.date(1900, 1, 1), None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "p string, f string")
    assert [r[0] for r in df.select(c.prefer_source("p", "f")).collect()] == ["Male", "Female", "n/a"]


def test_fill_missing_keeps_negatives(spark):
    df = spark.createDataFrame([(None,), (-1,), (5,)], "cost bigint")
    assert [r.cost for r in fill_missing(df, {"cost": 0}).collect()] == [0, -1, 5]
