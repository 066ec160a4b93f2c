"""Helpers shared by the corpus operators: tables, folds, staged results and word segments."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import compress
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text, modulo ``folds``, is ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The files outlive lost executors and cut the lineage, and unlike ``checkpoint()``
    they are columnar and compressed. They stay under the session's checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Cells of a member filter, and of one slice of it.
FILTER_BITS, FILTER_SLICE_BITS = 27, 22


def member_filter(ids: DataFrame) -> Callable[[Column], Column]:
    """A test whether an id may be among ``ids``, a single column: never false for one that is.

    A bit field of 16 MB answers it, whatever the number of ids; up to some 20 million of them, it
    keeps out most others. Use it to drop rows while they are read, before an exact join.
    """
    cell_of = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))
    cells = ids.select(cell_of(F.col(ids.columns[0])).alias("cell")).withColumn("slice", F.shiftright("cell", FILTER_SLICE_BITS))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            found = batch.column("cell").to_numpy()
            for number in np.unique(found >> FILTER_SLICE_BITS).tolist():
                marked = slices.setdefault(number, np.zeros(1 << FILTER_SLICE_BITS, bool))
                marked[found[found >> FILTER_SLICE_BITS == number] & ((1 << FILTER_SLICE_BITS) - 1)] = True
        for number, marked in slices.items():
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([np.packbits(marked).tobytes()])], ["slice", "bits"])

    bits = np.zeros((1 << (FILTER_BITS - FILTER_SLICE_BITS), (1 << FILTER_SLICE_BITS) // 8), np.uint8)
    for row in cells.repartition("slice").mapInArrow(mark, "slice long, bits binary").collect():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    @F.arrow_udf("boolean")
    def may_hold(cells: pa.Array) -> pa.Array:
        at = cells.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))

    return lambda column: may_hold(cell_of(column))


def text_slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most_bytes`` of text, so memory stays bounded.

    Rows are never cut: one text above the limit forms a slice of its own. In a column of
    lists, their elements count instead of bytes.
    """
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(length(values), 0).to_pylist()
    first, total = 0, 0
    for row, size in enumerate(sizes):
        if total and total + size > most_bytes:
            yield batch.slice(first, row - first)
            first, total = row, 0
        total += size
    if first < batch.num_rows:
        yield batch.slice(first)


#: A space beside other white space; where it occurs, single spaces are looked for one by one.
CROWDED_SPACE = re.compile(r" \s|\s ")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Marks that often follow a word.
MARKS = "!#$%&*,.:;?"


def spaced_segments(text: str) -> tuple[str, list[str]]:
    """Cut a text at each single space between two visible characters: the first part and the others.

    Byte-level BPE tokenizers split words there in any context, so the parts can be encoded
    on their own, all but the first with their space in front, and their ids joined.
    """
    parts = LONE_SPACE.split(text) if CROWDED_SPACE.search(text) else text.split(" ")
    return parts.pop(0), parts


class SegmentCache:
    """Remembers the encoding of segments, so each distinct one is encoded about once per worker.

    ``encode_texts`` turns each text of a list into its ids as little-endian 32-bit numbers.
    ``encode_words`` may do so faster for texts that each begin with their only space and
    neither go on nor end with white space. The cache starts afresh beyond ``capacity``
    segments; results do not depend on that.
    """

    def __init__(
        self,
        encode_texts: Callable[[list[str]], list[bytes]],
        encode_words: Callable[[list[str]], list[bytes]] | None = None,
        capacity: int = 200_000,
    ) -> None:
        self.encode_texts, self.encode_words, self.capacity = encode_texts, encode_words or encode_texts, capacity
        self.known: dict[str, bytes] = {}

    def learn(self, segments: Iterable[str], encode_new: Callable[[list[str]], list[bytes]]) -> None:
        """Encode those segments, each with a space in front, that are not known yet."""
        new = [segment for segment in segments if segment not in self.known]
        self.known.update(zip(new, encode_new([f" {segment}" for segment in new]), strict=True))

    def learn_words(self, words: list[str]) -> None:
        """The same for words. Marks after a letter are cut off first: byte-level BPE tokenizers split there."""
        stems: dict[str, str] = {}
        for word in words:
            if word[-1] in MARKS and word not in self.known:
                stem = word.rstrip(MARKS)
                if stem and stem[-1] < "\u0250" and stem[-1].isalpha():
                    stems[word] = stem
        self.learn({*words}.difference(stems).union(stems.values()), self.encode_words)
        tails = [*{word[len(stem) :] for word, stem in stems.items()}]
        marks = dict(zip(tails, self.encode_texts(tails), strict=True))
        self.known.update((word, self.known[stem] + marks[word[len(stem) :]]) for word, stem in stems.items())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The encoding of each text; a null counts as empty.

        Arrow cuts all texts at their spaces and finds the distinct segments. The first and
        the last segment of a text may hold white space at its ends and are encoded anew.
        """
        if len(self.known) > self.capacity:
            self.known.clear()
        texts = texts.fill_null("")
        cut = pc.split_pattern(texts, " ")
        bounds, coded = cut.offsets.to_numpy(), cut.values.dictionary_encode()
        firsts, lasts = (cut.values.take(pa.array(at)).to_pylist() for at in (bounds[:-1], bounds[1:] - 1))
        codes = coded.indices.to_numpy()
        inner = np.ones(len(codes), bool)
        inner[bounds[:-1]] = inner[bounds[1:] - 1] = False
        used = np.flatnonzero(np.bincount(codes[inner]))
        segments = coded.dictionary.take(pa.array(used)).to_numpy(zero_copy_only=False).tolist()
        is_word = [s != "" and not s[0].isspace() and not s[-1].isspace() for s in segments]
        words = [*compress(segments, is_word)]
        self.learn_words(words)
        found = [*map(self.known.__getitem__, words)]
        pool = np.frombuffer(b"".join(found), "<u4")
        lengths, begins = np.zeros((2, len(coded.dictionary)), np.int64)
        lengths[used[is_word]] = sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins[used[is_word]] = np.cumsum(sizes) - sizes
        crowded = np.zeros(len(coded.dictionary), bool)
        crowded[used] = ~np.array(is_word, bool)

        starts = self.encode_texts(firsts)
        ends = self.encode_texts([f" {last}" for last in lasts])
        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            middle = codes[a + 1 : b - 1]
            if b - a == 1:
                yield starts[row]
            elif firsts[row][-1:].isspace() or lasts[row][:1].isspace() or crowded[middle].any():
                yield self.encode_crowded(texts[row].as_py())
            else:
                counts = lengths[middle]
                shifts = begins[middle] - np.cumsum(counts) + counts
                yield starts[row] + pool[np.repeat(shifts, counts) + np.arange(counts.sum())].tobytes() + ends[row]

    def encode_crowded(self, text: str) -> bytes:
        """The encoding of a text in which some spaces stand beside other white space."""
        start, rest = spaced_segments(text)
        self.learn(dict.fromkeys(rest), self.encode_texts)
        return self.encode_texts([start])[0] + b"".join(map(self.known.__getitem__, rest))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, most_rows: int) -> list[tuple[str, int]]:
    """At most ``most_rows`` labelled texts outside the held-out fold, chosen by a hash of their id.

    Rows without a label, an id or a text are left out. The sample is small enough for one
    process to fit a classifier on it.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out)
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(most_rows)
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.where("text is not null").join(F.broadcast(chosen), "doc_id")
    return sorted((row.text, row.label) for row in found.select("text", "label").collect())


class TextModel(Protocol):
    def score(self, texts: list[str]) -> np.ndarray: ...


def model_score(spark: SparkSession, model: TextModel) -> Column:
    """The model's score of the column ``text``; nulls count as empty texts."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))
        scores = [shared.value.score([text or "" for text in part.column("text").to_pylist()]) for part in parts]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(F.col("text").cast("string"))


def scored(documents: DataFrame, held_out: Column, score: Column, threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) of every row."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int, penalty: float, turns: int = 300) -> np.ndarray:
    """Weights of a logistic regression on a sparse matrix; the last weight is the intercept.

    Accelerated gradient descent on the mean log-loss with an L2 ``penalty`` on all but the intercept.
    """
    n = len(labels)
    norms = np.bincount(rows, values**2, n)
    rate = 1 / (0.25 * (norms.max(initial=0) + 1) + penalty)
    weights = ahead = np.zeros(width + 1)
    for turn in range(turns):
        margin = np.bincount(rows, values * ahead[columns], n) + ahead[-1]
        error = (1 / (1 + np.exp(-margin)) - labels) / n
        slope = np.append(np.bincount(columns, values * error[rows], width) + penalty * ahead[:-1], error.sum())
        step = ahead - rate * slope
        ahead = step + turn / (turn + 3) * (step - weights)
        weights = step
    return weights
