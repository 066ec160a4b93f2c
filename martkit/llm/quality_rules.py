"""Document quality rules: text statistics and cross-document line frequency.

Lines that many documents of one host share are menus, notices or templates. A document is
depleted, and rejected, if little is left of it without them. Everything is built-in
DataFrame functions; verdicts store and shuffle only line hashes and counts, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import read_table, staged

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that the text holds twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the starts of the repeated
    ones, in text order, then each cover three words or up to the next start.
    """
    at = lambda k: F.sequence(F.lit(0), k)
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            at(F.size(words) - 3),
            lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
        ),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    # each step passes its array on through a one-element array, so it is computed once
    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    same = lambda s, a, b: F.coalesce(F.get(s, a)["h"] == F.get(s, b)["h"], F.lit(False))
    starts = once(
        F.array_sort(windows),
        lambda s: F.transform(
            F.filter(F.when(F.size(s) > 0, at(F.size(s) - 1)).otherwise(F.array().cast("array<int>")), lambda j: same(s, j, j - 1) | same(s, j, j + 1)),
            lambda j: F.get(s, j)["i"],
        ),
    )
    return once(
        F.array_sort(starts),
        lambda r: F.aggregate(
            F.transform(r, lambda start, k: F.least(F.lit(3), F.coalesce(F.get(r, k + 1) - start, F.lit(3)))),
            F.lit(0),
            lambda total, covered: total + covered,
        ),
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, one row per input row."""
    without = lambda chars: F.length("text") - F.length(F.translate("text", chars, ""))
    split = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).select("doc_id", "text", words(F.col("text")).alias("words"), F.filter(F.split("text", "\n"), has_word).alias("lines"))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - without(SPACES)).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def has_word(line: Column) -> Column:
    return F.translate(line, SPACES, "") != ""


def line_key(line: Column) -> Column:
    """Equal for lines that are equal in lower case and with single spaces."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"\s+", " ")))


def document_lines(documents: DataFrame, host: str) -> DataFrame:
    """row (a hash of the whole row's id, host and text), doc_id, host, line and n (its words) of every line with words."""
    rows = documents.select(
        row_key(host).alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.explode(
            F.transform(
                F.filter(F.split(F.col("text").cast("string"), "\n"), has_word),
                lambda line: F.struct(line_key(line).alias("line"), F.size(words(line)).alias("n")),
            )
        ).alias("l"),
    )
    return rows.select("row", "doc_id", "host", "l.line", "l.n")


def row_key(host: str) -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col(host).cast("string"), F.col("text").cast("string"))


def frequent_lines(lines: DataFrame, most_documents: int) -> DataFrame:
    """host and line of the lines that more than ``most_documents`` documents of a host hold."""
    counts = lines.where("doc_id is not null").groupBy("host", "line").agg(F.count_distinct("doc_id").alias("documents"))
    return counts.where(F.col("documents") > most_documents).select("host", "line")


def remove_frequent_lines(documents: DataFrame, host: str = "source", most_documents: int = 50) -> DataFrame:
    """The documents with all their columns, their texts without the lines that many documents of the host share.

    A line, in lower case and with single spaces, is frequent if more than
    ``most_documents`` documents of the same host hold it. All its occurrences go; other
    lines, blank ones among them, stay as they are. Rows without a doc_id do not count as
    documents but lose their frequent lines too.
    """
    lines = staged(document_lines(documents, host))
    found = lines.join(frequent_lines(lines, most_documents), ["host", "line"]).groupBy("row").agg(F.collect_set("line").alias("frequent"))
    text = F.col("document.text").cast("string")
    left = F.filter(F.split(text, "\n"), lambda line: ~(has_word(line) & F.array_contains("frequent", line_key(line))))
    cleaned = F.when(F.col("frequent").isNull(), text).otherwise(F.array_join(left, "\n"))
    rows = documents.select(row_key(host).alias("row"), F.struct("*").alias("document")).join(found, "row", "left")
    return rows.select(*(cleaned.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))


def depleted_documents(documents: DataFrame, host: str, most_documents: int, least_left: float) -> DataFrame:
    """The distinct doc_ids that keep less than ``least_left`` of their words in ``remove_frequent_lines``."""
    lines = staged(document_lines(documents.where("doc_id is not null"), host).drop("row"))
    frequent = frequent_lines(lines, most_documents).withColumn("frequent", F.lit(True))
    left = lines.join(frequent, ["host", "line"], "left").groupBy("doc_id").agg(
        F.sum("n").alias("words"), F.sum(F.when(F.col("frequent").isNull(), F.col("n")).otherwise(0)).alias("left")
    )
    return left.where(F.col("left") < least_left * F.col("words")).select("doc_id")


def judge_quality(documents: DataFrame, host: str = "source", most_documents: int = 50, least_left: float = 0.3) -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated 3-word
    windows. ``kept``: not failed and not depleted (see ``depleted_documents``). A null text
    has no words and fails. Rows without a doc_id are judged by their statistics alone;
    repeated rows count as one document and get equal results. Other columns are ignored.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    depleted = depleted_documents(documents, host, most_documents, least_left).withColumn("depleted", F.lit(True))
    return (
        text_statistics(documents)
        .withColumn("base_failed", failed)
        .join(depleted, "doc_id", "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull())
        .drop("depleted")
    )


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge all documents, with their source as the host."""
    return judge_quality(read_table(spark, source_dir, "documents"))
