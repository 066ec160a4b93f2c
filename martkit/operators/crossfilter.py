"""Cross-filtered dashboard pages computed in one aggregation pass.

A page is a set of sheets. Each sheet groups by one member expression (or none, for a
KPI) and computes named measures. A selection made on one sheet filters every other
sheet of the page: OR within one selection, AND across selections, a selected null
matching null. The page is evaluated with a single ``groupingSets`` aggregation over
one scan; every measure is a conditional aggregate guarded by its sheet's predicate,
and the result is reshaped to a long table (sheet, member, measure, value).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Builds an aggregate from a measure column already guarded by its sheet's filter.
Aggregate = Callable[[Column], Column]


def sum_of(c: Column) -> Column:
    return F.sum(c)


def mean_of(c: Column) -> Column:
    return F.avg(c)


def count_of(c: Column) -> Column:
    return F.count(c)


@dataclass(frozen=True)
class Measure:
    name: str
    value: Column
    aggregate: Aggregate


@dataclass(frozen=True)
class Sheet:
    """One worksheet: its member (None for a KPI), measures, and whether a null member is hidden."""

    name: str
    member: Column | None
    measures: tuple[Measure, ...]
    hide_null: bool = False
    member_text: Callable[[Column], Column] = field(default=lambda c: c.cast("string"))
    year_of: Column | None = None  # for a year member: the date it is taken from


@dataclass(frozen=True)
class Selection:
    """Members selected on ``sheet``; ``None`` in ``values`` selects the null member."""

    sheet: str
    values: tuple[object, ...]


def _member_predicate(sheet: Sheet, values: Sequence[object]) -> Column:
    """Rows whose member is one of ``values``.

    Years are tested as date ranges on the underlying date, so Parquet statistics
    (and partition pruning on a year-partitioned extract) can apply.
    """
    non_null = [v for v in values if v is not None]
    parts: list[Column] = []
    if sheet.year_of is not None:
        for year in non_null:
            y = int(year)
            parts.append((sheet.year_of >= F.lit(dt.date(y, 1, 1))) & (sheet.year_of < F.lit(dt.date(y + 1, 1, 1))))
        if len(non_null) < len(values):
            parts.append(sheet.year_of.isNull())
    else:
        if non_null:
            parts.append(sheet.member.isin(non_null))
        if len(non_null) < len(values):
            parts.append(sheet.member.isNull())
    return reduce(lambda a, b: a | b, parts) if parts else F.lit(False)


def sheet_predicates(sheets: Sequence[Sheet], selections: Sequence[Selection]) -> dict[str, Column | None]:
    """Each sheet's filter from the selections made on the other sheets (None: unfiltered)."""
    by_name = {s.name: s for s in sheets}
    unknown = [sel.sheet for sel in selections if sel.sheet not in by_name]
    if unknown:
        raise ValueError(f"selection on unknown sheet(s) {unknown}")
    preds = {}
    for s in sheets:
        others = [_member_predicate(by_name[sel.sheet], sel.values) for sel in selections if sel.sheet != s.name]
        preds[s.name] = reduce(lambda a, b: a & b, others) if others else None
    return preds


def evaluate_page(df: DataFrame, sheets: Sequence[Sheet], selections: Sequence[Selection] = ()) -> DataFrame:
    """All sheets of a page as (sheet, member, measure, value) rows, from one scan.

    A sheet contributes a member only if at least one row qualifies for it, and a sheet
    without members always contributes its measures; null
    members of sheets that hide them are dropped after aggregating, so those rows still
    count in KPIs.
    """
    narrowed = sheet_predicates(sheets, selections)
    if narrowed and all(p is not None for p in narrowed.values()):
        # Every sheet is narrowed: rows that no sheet needs can be skipped at the scan.
        df = df.where(reduce(lambda a, b: a | b, narrowed.values()))
    preds = {name: (p if p is not None else F.lit(True)) for name, p in narrowed.items()}

    member_cols: list[str] = []
    member_of: dict[str, str | None] = {}
    seen: dict[str, str] = {}
    prepared = df
    for s in sheets:
        if s.member is None:
            member_of[s.name] = None
            continue
        key = str(s.member)
        if key not in seen:
            seen[key] = f"__m{len(seen)}"
            member_cols.append(seen[key])
            prepared = prepared.withColumn(seen[key], s.member)
        member_of[s.name] = seen[key]

    aggs: list[Column] = []
    for i, s in enumerate(sheets):
        pred = preds[s.name]
        aggs.append(F.count_if(pred).alias(f"__q{i}"))
        for j, m in enumerate(s.measures):
            aggs.append(m.aggregate(F.when(pred, m.value)).alias(f"__v{i}_{j}"))

    sets = sorted({(member_of[s.name],) if member_of[s.name] else () for s in sheets}, key=len)
    grouped = prepared.groupingSets([list(gs) for gs in sets], *member_cols).agg(
        F.grouping_id().alias("__gid"), *aggs
    )

    n = len(member_cols)

    def gid_of(member: str | None) -> int:
        full = (1 << n) - 1
        if member is None:
            return full
        return full ^ (1 << (n - 1 - member_cols.index(member)))

    entries: list[Column] = []
    totals: list[tuple] = []
    for i, s in enumerate(sheets):
        member = member_of[s.name]
        cond = (F.col("__gid") == gid_of(member)) & (F.col(f"__q{i}") > 0)
        if member is None:
            totals += [(s.name, None, m.name, None) for m in s.measures]
        elif s.hide_null:
            cond = cond & F.col(member).isNotNull()
        member_value = s.member_text(F.col(member)) if member is not None else F.lit(None).cast("string")
        for j, m in enumerate(s.measures):
            entries.append(
                F.when(
                    cond,
                    F.struct(
                        F.lit(s.name).alias("sheet"),
                        member_value.alias("member"),
                        F.lit(m.name).alias("measure"),
                        F.col(f"__v{i}_{j}").cast("double").alias("value"),
                    ),
                )
            )
    page = grouped.select(F.inline(F.array_compact(F.array(*entries))))
    if not totals:
        return page
    # sheets without members always show their measures, as nulls if no row qualifies
    empty = df.sparkSession.createDataFrame(totals, "sheet string, member string, measure string, value double")
    return page.unionAll(empty).groupBy("sheet", "member", "measure").agg(F.max("value").alias("value"))


def with_share(page: DataFrame, sheet: str, measure: str, share_name: str = "share") -> DataFrame:
    """Add, for one sheet, each member's ``measure`` as a fraction of the sheet's total.

    The total is a scalar subquery over the page's rows of that sheet, so no join or
    single-partition window is needed however many members the sheet has.
    """
    rows = page.where((F.col("sheet") == sheet) & (F.col("measure") == measure))
    total = rows.select(F.sum("value")).scalar()
    shares = rows.select("sheet", "member", F.lit(share_name).alias("measure"), F.try_divide(F.col("value"), total).alias("value"))
    return page.unionByName(shares)
