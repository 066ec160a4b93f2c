import datetime as dt
import tempfile
from decimal import Decimal

from martkit.plans import cards

ACTIVITY = (
    "client_num bigint, week_start_date date, annual_fees int, total_trans_amt int, total_trans_ct int, "
    "interest_earned decimal(18,2), week_start date"
)
DAY = dt.date(2023, 1, 1)


def activity(spark, rows):
    """Made-up activity for the test: (client, weeks after the first one or None, amount)."""
    week = lambda n: None if n is None else DAY + dt.timedelta(weeks=n)
    return spark.createDataFrame([(c, week(n), 10, a, 1, Decimal("0.50"), week(n)) for c, n, a in rows], ACTIVITY)


def test_undated_rows_may_arrive_later(spark):
    path = f"{tempfile.mkdtemp(prefix='cards-')}/activity"
    first = activity(spark, [(1, 0, 5), (1, 0, 5), (2, None, 7)])
    later = activity(spark, [(1, 1, 5), (3, None, 8), (3, None, 8), (2, None, 7), (9, 0, 1)])
    for batch, rows in ((first, 3), (first, 3), (later, 6), (later, 6), (first, 6)):
        assert cards.append_card_week(batch, path).count() == rows
    undated = cards.append_card_week(first, path).where("week_start_date is null")
    assert sorted(r.client_num for r in undated.collect()) == [2, 3, 3]


def test_spend_without_a_holder_is_reported(spark):
    spend = activity(spark, [(1, 0, 5), (1, 1, 6), (7, 0, 20), (None, 0, 100)])
    holders = spark.createDataFrame([(1, 34, "F", 60000), (2, None, None, 10)], "client_num bigint, customer_age int, gender string, income int")
    rows = cards.spend_by_demographic(spend, holders, ("gender", "age_group")).collect()
    assert {(r.attribute, r.value, r.customers, r.transaction_amount, r.revenue) for r in rows} == {
        ("gender", "F", 1, 11, Decimal("32.00")), ("gender", None, 1, 0, Decimal("0.00")),
        ("gender", cards.NO_HOLDER, 1, 120, Decimal("141.00")),
        ("age_group", "30-39", 1, 11, Decimal("32.00")), ("age_group", None, 1, 0, Decimal("0.00")),
        ("age_group", cards.NO_HOLDER, 1, 120, Decimal("141.00")),
    }


def test_weekly_changes(spark):
    rows = cards.weekly_trend(activity(spark, [(1, 0, 10), (1, 0, 10), (2, 1, 30), (3, 3, 5), (None, None, 5)])).collect()
    found = {r.week_start: (r.clients, r.transactions, r.spend, r.revenue, r.spend_change) for r in rows}
    assert found == {
        DAY: (1, 2, 20, Decimal("41.00"), None),
        DAY + dt.timedelta(weeks=1): (1, 1, 30, Decimal("40.50"), 0.5),
        DAY + dt.timedelta(weeks=3): (1, 1, 5, Decimal("15.50"), None),
        None: (0, 1, 5, Decimal("15.50"), None),
    }
