"""Credit card activity and card holders: typed feed loading, weekly appends and reports.

Feeds are CSV files with a byte-order mark, headers with spaces, space-padded values
and day-first dates. ``read_card_feed`` normalises headers to snake_case, trims every
text value and types the columns (a value that does not fit fails the load).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from martkit.sources.readers import read_table, snake_case
from martkit.sources.schemas import CARD_ACTIVITY_SCHEMA, CARD_HOLDER_SCHEMA, struct_of

CARD_DATE_FORMAT = "dd-MM-yyyy"
NO_HOLDER = "no holder record"
DEMOGRAPHICS = ("gender", "age_group", "education_level", "marital_status", "income_group", "customer_job")


def read_card_csv(spark: SparkSession, path: str, ddl: str, date_format: str = CARD_DATE_FORMAT) -> DataFrame:
    """Read a card feed: normalise headers, trim values, then type by the declared schema."""
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    schema = struct_of(ddl)
    named = {snake_case(c): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name not in named]
    if missing:
        raise ValueError(f"card feed lacks columns {missing}")
    cols: list[Column] = []
    for f in schema.fields:
        text = F.trim(F.col(f"`{named[f.name]}`"))
        if isinstance(f.dataType, DateType):
            cols.append(F.to_date(text, date_format).alias(f.name))
        else:
            cols.append(text.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_card_feed(spark: SparkSession, activity_path: str, holders_path: str) -> tuple[DataFrame, DataFrame]:
    """(weekly card activity, card holders), both typed."""
    return (
        read_card_csv(spark, activity_path, CARD_ACTIVITY_SCHEMA),
        read_card_csv(spark, holders_path, CARD_HOLDER_SCHEMA),
    )


def append_card_week(activity: DataFrame, path: str) -> DataFrame:
    """Append activity rows to the stored card table, skipping weeks it already holds.

    The table is partitioned by week start, so the loaded weeks come from partition
    values. A rerun with the same week adds nothing; the append commits atomically.
    Rows without a week may arrive at any time: those that the table lacks are added,
    repeated ones included.
    Rows are rebalanced on the week before writing, so each week gets few files and a
    large week is still split across tasks.
    """
    spark = activity.sparkSession
    new_rows = activity
    try:
        stored = spark.read.schema(activity.schema).parquet(path)
        loaded = stored.where("week_start_date is not null").select("week_start_date").distinct()
        dated = activity.where("week_start_date is not null").join(loaded, "week_start_date", "left_anti")
        content = F.sha2(F.to_json(F.struct(*activity.columns)), 256)
        undated = activity.where("week_start_date is null").withColumn("__content", content)
        known = stored.where("week_start_date is null").select(content.alias("__content")).distinct()
        new_rows = dated.select(activity.columns).unionAll(undated.join(known, "__content", "left_anti").select(activity.columns))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    (
        new_rows.select(*activity.columns)
        .hint("rebalance", "week_start_date")
        .write.mode("append")
        .partitionBy("week_start_date")
        .parquet(path)
    )
    return spark.read.parquet(path)


def with_bands(holders: DataFrame) -> DataFrame:
    """Add age and income bands used as demographic attributes."""
    age_low = (F.floor(F.col("customer_age") / 10) * 10).cast("int")
    income_low = (F.floor(F.col("income") / 25000) * 25).cast("int")
    return holders.withColumns(
        {
            "age_group": F.when(age_low.isNotNull(), F.concat(age_low.cast("string"), F.lit("-"), (age_low + 9).cast("string"))),
            "income_group": F.when(income_low.isNotNull(), F.concat(income_low.cast("string"), F.lit("K+"))),
        }
    )


def _per_client(activity: DataFrame) -> DataFrame:
    """Activity reduced to one row per client before any join (partial aggregation absorbs hot clients)."""
    return activity.groupBy("client_num").agg(
        F.sum("total_trans_amt").alias("transaction_amount"),
        F.sum("total_trans_ct").alias("transactions"),
        F.sum("interest_earned").alias("interest_earned"),
        F.sum("annual_fees").alias("annual_fees"),
    )


def spend_by_demographic(activity: DataFrame, holders: DataFrame, attributes: Sequence[str] = DEMOGRAPHICS) -> DataFrame:
    """Card spending and revenue per value of each demographic attribute.

    Revenue is annual fees plus transaction amount plus interest earned. One grouping-
    sets pass covers every attribute; holders without activity count with zero spend. The
    activity of clients who are no known holders, or of rows without a client, has a value
    of its own in each attribute, so that every attribute adds up to all spending.
    """
    known = with_bands(holders).withColumn("__known", F.lit(True))
    joined = known.join(_per_client(activity), "client_num", "full")
    joined = joined.withColumns({a: F.when(F.col("__known"), F.col(a).cast("string")).otherwise(NO_HOLDER) for a in attributes})
    revenue = (
        F.coalesce(F.col("annual_fees"), F.lit(0))
        + F.coalesce(F.col("transaction_amount"), F.lit(0))
        + F.coalesce(F.col("interest_earned"), F.lit(0))
    )
    grouped = joined.groupingSets([[a] for a in attributes], *attributes).agg(
        F.grouping_id().alias("__gid"),
        F.count_distinct("client_num").alias("customers"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("bigint").alias("transaction_amount"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("interest_earned"), F.lit(0)).cast("decimal(22,2)").alias("interest_earned"),
        F.sum(revenue).cast("decimal(22,2)").alias("revenue"),
    )
    n = len(attributes)
    attr = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, a in enumerate(attributes):
        gid = ((1 << n) - 1) ^ (1 << (n - 1 - i))
        attr = F.when(F.col("__gid") == gid, F.lit(a)).otherwise(attr)
        value = F.when(F.col("__gid") == gid, F.col(a).cast("string")).otherwise(value)
    return grouped.select(
        attr.alias("attribute"), value.alias("value"), "customers", "transaction_amount", "transactions",
        "interest_earned", "revenue",
    )


def weekly_trend(activity: DataFrame) -> DataFrame:
    """Clients, transactions, spend and revenue per week, with the change against the week seven days before.

    Takes ``week_start`` dates; rows without one form a week of their own. A change is null if the
    earlier week is missing or had none.
    """
    amount = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    interest = amount("interest_earned", "decimal(18,2)")
    weeks = activity.groupBy("week_start").agg(
        F.count_distinct("client_num").alias("clients"),
        amount("total_trans_ct", "bigint").alias("transactions"),
        amount("total_trans_amt", "bigint").alias("spend"),
        (amount("annual_fees", "bigint") + amount("total_trans_amt", "bigint") + interest).cast("decimal(18,2)").alias("revenue"),
    )
    before = weeks.select(F.date_add("week_start", 7).alias("__next"), F.col("spend").alias("__spend"), F.col("revenue").alias("__revenue"))
    change = lambda c: F.try_divide((F.col(c) - F.col(f"__{c}")).cast("double"), F.col(f"__{c}").cast("double")).alias(f"{c}_change")
    return weeks.join(before, F.col("week_start") == F.col("__next"), "left").select(weeks.columns + [change("spend"), change("revenue")])


def risk_by_segment(activity: DataFrame, holders: DataFrame, segments: Sequence[str] = ("card_category", "customer_job")) -> DataFrame:
    """Delinquency rate and mean utilisation per segment over all activity rows.

    Segments may come from the activity (card category) or the holder (job). Activity
    is first reduced to one row per (client, activity segments) with sums and counts,
    so a client with a large share of rows crosses the join as one row per task; the
    rates are then ratios of summed sums, equal to means over the original rows.
    """
    activity_segments = [c for c in segments if c in activity.columns]
    holder_segments = [c for c in segments if c not in activity.columns]
    per_client = activity.groupBy("client_num", *activity_segments).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("delinquent_acc").cast("double")).alias("delinquent"),
        F.count("delinquent_acc").alias("delinquent_n"),
        F.sum(F.col("avg_utilization_ratio").cast("double")).alias("utilisation"),
        F.count("avg_utilization_ratio").alias("utilisation_n"),
    )
    joined = per_client.join(holders.select("client_num", *holder_segments), "client_num", "left")
    return joined.groupBy(*segments).agg(
        F.sum("rows").alias("account_weeks"),
        F.count_distinct("client_num").alias("customers"),
        F.try_divide(F.sum("delinquent"), F.sum("delinquent_n")).alias("delinquency_rate"),
        F.try_divide(F.sum("utilisation"), F.sum("utilisation_n")).alias("mean_utilisation"),
    )


def score_gap(respondents: DataFrame, group: str, score: str) -> DataFrame:
    """Respondents and mean score per group, and each group's gap to the best group's mean.

    The best mean is a scalar subquery over the grouped rows, so no join is needed.
    """
    per_group = respondents.groupBy(F.col(group).alias("group_name")).agg(
        F.count(F.lit(1)).alias("respondents"), F.avg(F.col(score).cast("double")).alias("mean_score")
    )
    best = per_group.select(F.max("mean_score")).scalar()
    return per_group.withColumn("gap_to_best", best - F.col("mean_score"))


# ---- entry points over a folder of source tables -------------------------------------


def weekly_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly card report; week texts that form no date count as missing."""
    week = F.try_to_date(F.trim("week_start_date"), CARD_DATE_FORMAT)
    return weekly_trend(read_table(spark, source_dir, "card_activity").withColumn("week_start", week))


def satisfaction_by_industry_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job satisfaction per industry; names compare without case and surplus spaces, scores beyond 0 to 10 don't count."""
    answers = read_table(spark, source_dir, "survey_respondents").select(
        F.nullif(F.lower(F.trim(F.regexp_replace("industry", r"\s+", " "))), F.lit("")).alias("industry"),
        F.when(F.col("job_satisfaction").between(0, 10), F.col("job_satisfaction")).alias("job_satisfaction"),
    )
    return score_gap(answers, "industry", "job_satisfaction")
