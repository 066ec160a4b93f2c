import math

from pyspark.sql import functions as F

from martkit.operators import profile as pr
from martkit.plans import profiling as pf
from tests.oracle import assert_same, duck


def test_shape_matches_expected_sql(spark, sf):
    assert_same(pf.profile_shape_job(spark, sf), sf, pf.PROFILE_SHAPE_SQL)


def test_duplicates_match_expected_sql(spark, sf):
    assert_same(pf.duplicate_rows_job(spark, sf), sf, pf.DUPLICATE_ROWS_SQL)


def test_columns_add_up_and_match_null_counts(spark, sf):
    rows = pf.profile_columns_job(spark, sf).collect()
    con = duck(sf)
    shapes = {t: con.execute(f"SELECT count(*) FROM {t}").fetchone()[0] for t in pf.PROFILED_TABLES}
    for r in rows:
        assert r.non_null + r.missing == shapes[r.table_name]
        want = con.execute(f'SELECT count(*) FILTER (WHERE "{r.column_name}" IS NULL) FROM {r.table_name}').fetchone()[0]
        if r.data_type != "double":
            assert r.missing == want, (r.table_name, r.column_name)
    assert len({(r.table_name, r.column_name) for r in rows}) == len(rows)


def test_nan_counts_as_missing_and_three_copies_make_two(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (None, "a"), (None, "a")], "x double, y string")
    cols = {r.column_name: r for r in pr.profile_columns(df, "t").collect()}
    assert cols["x"].missing == 3 and cols["y"].missing == 0
    dup = spark.createDataFrame([("a", [1, 2]), ("a", [1, 2]), ("a", [1, 2]), ("a", [2, 1])], "k string, v array<int>")
    r = pr.duplicate_rows(dup, "t").collect()[0]
    assert (r.distinct_rows, r.duplicates) == (2, 2)
    assert pr.duplicate_copies(dup).count() == 2
    assert not math.isnan(1.0)
    assert pr.value_counts(df.withColumn("y", F.lit(None).cast("string")), "y").count() == 0


def test_columns_match_expected_sql(spark, sf):
    assert_same(pf.profile_columns_job(spark, sf), sf, pf.PROFILE_COLUMNS_SQL)
