"""Jobs that store several results report row counts that must equal the per-step SQL."""

import pytest

from martkit.plans import dashboard as db
from martkit.plans import matches as mt
from martkit.plans import order_analytics as oa
from martkit.plans import warehouse_jobs as wj
from tests.oracle import assert_same

CASES = [
    (oa.order_analytics_job, oa.ORDER_ANALYTICS_SQL),
    (wj.load_bronze_job, wj.LOAD_BRONZE_SQL),
    (wj.load_silver_job, wj.LOAD_SILVER_SQL),
    (db.refresh_job, db.DASHBOARD_REFRESH_SQL),
    (mt.documents_to_csv_job, mt.DOCUMENTS_TO_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_counts_match_expected_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)
