"""Cleansing rules as Spark column expressions.

Every rule is a plain ``Column`` built from ``pyspark.sql.functions``, so it runs inside
whole-stage code generation and composes into a single projection per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Code tables of the CRM sources: trimmed, upper-cased code -> label.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings (trimmed, upper-cased) and their labels.
GENDER_SPELLINGS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# ERP country spellings (trimmed, upper-cased) and their standard names.
COUNTRY_SPELLINGS = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
}

# Stray characters left in player names by a bad text encoding, removed in this order.
MOJIBAKE_PAIR = "\u00e2\u20ac"  # the two characters "â€"
DAGGER = "\u2020"  # "†"
NO_BREAK_SPACE = "\u00a0"
BATTER_NAME_TOKENS = (MOJIBAKE_PAIR, NO_BREAK_SPACE)
PLAYER_NAME_TOKENS = (MOJIBAKE_PAIR, DAGGER, NO_BREAK_SPACE)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_code(c: str | Column, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Trim and upper-case a code, then map it; anything unmapped (null, empty) gives ``default``."""
    key = F.upper(F.trim(col_of(c)))
    out = None
    for code, label in mapping.items():
        out = (F.when(key == code, label) if out is None else out.when(key == code, label))
    return out.otherwise(default) if out is not None else F.lit(default)


def normalize_country(c: str | Column) -> Column:
    """Standardise country names and codes; others pass through trimmed; blank or null gives n/a."""
    value = F.trim(col_of(c))
    key = F.upper(value)
    out = F.when(value.isNull() | (value == ""), NOT_AVAILABLE)
    for spelling, name in COUNTRY_SPELLINGS.items():
        out = out.when(key == spelling, name)
    return out.otherwise(value)


def split_category_id(key: str | Column) -> Column:
    """Characters 1-5 of a product key with every '-' replaced by '_'."""
    return F.translate(F.substring(col_of(key), 1, 5), "-", "_")


def split_product_number(key: str | Column) -> Column:
    """A product key from character 7 to the end."""
    k = col_of(key)
    return F.substring(k, F.lit(7), F.greatest(F.length(k) - 6, F.lit(0)))


def parse_int_date(c: str | Column, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date: 0, null, other lengths or impossible dates give null.

    Parsed with integer arithmetic instead of a text formatter (several times cheaper
    per row): year, month and day are split off, the month must be 1-12 and the day
    must exist in that month, and only then is ``make_date`` evaluated. With
    ``strict=True`` an 8-digit value that is not a real date fails the job.
    """
    v = col_of(c).cast("bigint")
    eight_digits = (v >= 10_000_000) & (v <= 99_999_999)
    if strict:
        return F.when(eight_digits, F.to_date(v.cast("string"), "yyyyMMdd"))
    year = (v / 10_000).cast("int")
    month = ((v / 100).cast("bigint") % 100).cast("int")
    day = (v % 100).cast("int")
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        eight_digits & (month >= 1) & (month <= 12),
        F.when((day >= 1) & (day <= month_end), F.make_date(year, month, day)),
    )


def repaired_sales(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Sales replaced by quantity x |price| when null, non-positive or inconsistent.

    When sales is positive but quantity or price is null the comparison is unknown
    and the raw sales stays.
    """
    s, q, p = col_of(sales), col_of(quantity), col_of(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def repaired_price(sales: str, quantity: str, price: str) -> Column:
    """Price replaced by raw sales div raw quantity when null or non-positive.

    Integer division truncates toward zero; a zero or null quantity, or null sales,
    gives null. Arguments are column names of the raw values.
    """
    p = F.col(price)
    truncated = F.expr(f"`{sales}` div nullif(`{quantity}`, 0)")
    return F.when(p.isNull() | (p <= 0), truncated).otherwise(p)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (any case)."""
    v = col_of(c)
    return F.when(F.upper(v).startswith(prefix.upper()), F.substring(v, F.lit(len(prefix) + 1), F.length(v))).otherwise(v)


def remove_chars(c: str | Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(col_of(c), chars, "")


def null_after(c: str | Column, as_of: dt.date) -> Column:
    """Null out dates later than ``as_of``; earlier dates, however old, stay."""
    v = col_of(c)
    return F.when(v <= F.lit(as_of), v)


def prefer_source(primary: str | Column, fallback: str | Column, missing: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is the missing marker; then the fallback; then the marker."""
    p = col_of(primary)
    return F.when(p != missing, p).otherwise(F.coalesce(col_of(fallback), F.lit(missing)))


def flag_non_empty(c: str | Column, yes: str, no: str) -> Column:
    """``yes`` when the text has at least one character (a lone space counts), else ``no`` (null too)."""
    return F.when(F.length(col_of(c)) > 0, yes).otherwise(no)


def scrub_text(c: str | Column, tokens: Sequence[str]) -> Column:
    """Delete every occurrence of each token, in order; null stays null."""
    out = col_of(c)
    for token in tokens:
        out = F.replace(out, F.lit(token), F.lit(""))
    return out


def timestamp_literal(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock time, no zone)."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def profit(revenue: str | Column, cost: str | Column) -> Column:
    """Row-level revenue minus cost; null if either is null."""
    return col_of(revenue) - col_of(cost)


def day_span(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(col_of(end), col_of(start))
