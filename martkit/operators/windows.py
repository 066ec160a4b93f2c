"""Window-based operators: latest row per key, validity ranges, gap-free keys, shares.

Each keeps the data distributed. ``assign_surrogate_key`` in particular numbers rows
1..N without a single-partition window: rows are range-partitioned, sorted within
partitions and checkpointed, and each partition adds the row count of the partitions
before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import ensure_checkpoint_dir

POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (put the newest first).

    Null keys form one group. Spark plans this as a per-task top-1 before the shuffle
    and a final top-1 after it, so a key holding a large share of rows is reduced to
    one row per task before it moves.
    """
    rank_col = "__keep_rank"
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def next_start_minus_one(key: str | Column, start: Column, order: Sequence[Column]) -> Column:
    """End of validity: the next version's start minus one day; null for the last version.

    A window per key history: cheap, but a whole history is handled by one task. Use
    ``with_next_start`` when one history may hold a large share of all rows.
    """
    k = F.col(key) if isinstance(key, str) else key
    w = Window.partitionBy(k).orderBy(*order)
    return F.date_sub(F.lead(start).over(w), 1)


def with_next_start(df: DataFrame, key: str, start: str, ties: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the day before the next row's ``start`` within each ``key`` history.

    Rows follow each other by start (nulls first), then by ``ties``. Of rows that share a
    start only the last one looks further than its own group, so one window orders the rows
    of each (key, start) and another the distinct starts of each key. However long a history
    is, no task gets more of it than one start's rows or its list of dates. Null keys form
    one history.
    """
    dates = df.select(F.col(key).alias("__key"), F.col(start).alias("__start")).distinct()
    following = F.lead("__start").over(Window.partitionBy("__key").orderBy(F.col("__start").asc_nulls_first()))
    dates = dates.withColumn("__next", following)
    more = F.lead(F.lit(True)).over(Window.partitionBy(key, start).orderBy(*ties)).isNotNull()
    same = F.col(key).eqNullSafe(F.col("__key")) & F.col(start).eqNullSafe(F.col("__start"))
    end = F.date_sub(F.when(F.col("__more"), F.col(start)).otherwise(F.col("__next")), 1)
    kept = [F.col(f"`{c}`") for c in df.columns if c != name]
    return df.withColumn("__more", more).join(dates, same, "left").select(*kept, end.alias(name))


def assign_surrogate_key(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering all rows 1..N, gap-free, ascending by ``order``.

    Ties in ``order`` are broken by every column in table order (ascending, nulls
    first), so the numbering is deterministic up to fully identical rows. Each row also
    carries its input position as a last sort key, which spreads even identical rows
    over several range partitions: one repeated key cannot pile into one task.

    Range partitioning samples the data, so the sorted rows are checkpointed to the
    session's reliable checkpoint directory before positions are read. A lost executor
    then recomputes from the checkpoint, never from a differently sampled layout.
    Each partition's first key is the row count of all partitions before it; those
    counts are one row per partition, so the running sum over them is tiny. Unless
    ``partitions`` is given, the session's shuffle partition count applies and adaptive
    execution may merge small adjacent ranges.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [F.col(f"`{c}`") for c in df.columns]
    keyed = df.withColumn("__spread", F.monotonically_increasing_id())
    full_order = [*order, *[c.asc_nulls_first() for c in cols], F.col("__spread").asc()]
    # Without an explicit count, adaptive execution may merge adjacent small ranges; the
    # merged partitions stay in range order, so positions remain globally ascending.
    ranged = keyed.repartitionByRange(partitions, *full_order) if partitions else keyed.repartitionByRange(*full_order)
    frozen = ranged.sortWithinPartitions(*full_order).checkpoint(eager=True)

    pos = frozen.withColumn("__mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("__mid"), POSITION_BITS)
    index = F.col("__mid").bitwiseAND((1 << POSITION_BITS) - 1)
    counts = pos.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    numbered = pos.join(F.broadcast(offsets), part == F.col("__part"), "left")
    return numbered.select(*cols, (F.col("__off") + index + 1).cast("bigint").alias(name))


def percent_of_total(agg: DataFrame, measure: str, name: str, scale: int = 1) -> DataFrame:
    """Add each group's share of the total of ``measure`` (times an integer ``scale``).

    With a decimal measure the share stays decimal (exact), so later rounding is exact.

    The total is an uncorrelated scalar subquery over the aggregated rows: computed once
    and shipped to every task as a value, with no join and no single-partition window,
    whatever the number of groups. A zero or null total gives a null share.
    """
    total = agg.select(F.sum(measure)).scalar()
    return agg.withColumn(name, F.try_divide(F.col(measure) * F.lit(scale), total))
