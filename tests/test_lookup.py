from martkit.operators.lookup import left_join_spreading_nulls
from tests.oracle import sorted_rows


def test_null_keys_are_kept_and_never_match(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (2, "c"), (3, "d")], "k bigint, x string")
    right = spark.createDataFrame([(1, "one"), (1, "uno"), (None, "none"), (2, "two")], "rk bigint, y string")
    want = sorted_rows(left.join(right, left.k == right.rk, "left").select("k", "x", "y"))
    assert sorted_rows(left_join_spreading_nulls(left, right, "k", "rk").select("k", "x", "y")) == want
    assert len(want) == 6


def test_string_keys(spark):
    left = spark.createDataFrame([("K1",), (None,), ("K2",)], "k string")
    right = spark.createDataFrame([("K1", 1)], "rk string, v int")
    got = sorted_rows(left_join_spreading_nulls(left, right, "k", "rk").select("k", "v"))
    assert set(got) == {(None, None), ("K1", 1), ("K2", None)} and len(got) == 3
