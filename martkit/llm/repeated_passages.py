"""Removal of passages that an earlier document already has, word for word.

A passage is a window of 50 consecutive words. Most windows occur once, so a count-min sketch
first sorts out which may occur in several documents. It counts one key for each window: the
smallest hash among the window's 16-word runs. Equal windows have equal keys, and neighbouring
windows mostly share theirs, so a text has about 17 times fewer keys than words. Each partition
counts its documents' keys, and the counts are merged. A merged count is never too low, so
no repeated window is lost. Only windows whose count says two or more are then grouped exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import read_table, text_slices

WINDOW, RUN = 50, 16
#: The sketch has two rows of this many cells, dealt out in slices. More cells only save work: 2 ** 27 suit some 10 billion words.
CELL_BITS, SLICE_BITS = 27, 22
ROW_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
#: In the counts of a partition, this bit marks a cell that several of its documents hold.
SEVERAL = 1 << 31


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes in their order."""
    h = (a ^ (b * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def over_runs(values: np.ndarray, length: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``combine`` applied over each run of ``length`` neighbours, in doubling steps; the last two runs may overlap."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()  # on bytes: ASCII white space only


class Windows:
    """The windows of a text: a hash and a sketch key for each place where one starts."""

    def __init__(self, text: str | None) -> None:
        self.words = words_of(text)
        self.short = len(self.words) < WINDOW
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        self.runs = np.empty(0, np.uint64) if self.short else over_runs(hashes, RUN, mixed)

    def keys(self) -> np.ndarray:
        return self.runs if self.short else over_runs(self.runs, WINDOW - RUN + 1, np.minimum)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of each window, from the same four runs that cover it."""
        if self.short:
            return self.runs, self.runs
        doubled, rest = mixed(self.runs[:-RUN], self.runs[RUN:]), WINDOW - 2 * RUN
        return mixed(doubled[:-rest], doubled[rest:]), mixed(doubled[rest:], doubled[:-rest])


def cells(keys: np.ndarray, row: int) -> np.ndarray:
    return (keys * np.uint64(ROW_MULTIPLIERS[row]) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def sketch(texts: DataFrame) -> np.ndarray:
    """For each cell of both rows, as packed bits, whether several documents may share a key there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            keys = np.concatenate([np.empty(0, np.uint64), *[np.unique(Windows(t).keys()) for t in part.column("text").to_pylist()]])
            slices, counts = [], []
            for row in range(2):
                found, times = np.unique(cells(keys, row), return_counts=True)
                marked = ((found & ((1 << SLICE_BITS) - 1)) | np.where(times > 1, SEVERAL, 0)).astype("<u4")
                bounds = np.flatnonzero(np.diff(found >> SLICE_BITS, prepend=-1))
                slices += ((found[bounds] >> SLICE_BITS) + (row << (CELL_BITS - SLICE_BITS))).tolist()
                counts += [piece.tobytes() for piece in np.split(marked, bounds[1:])][: len(bounds)]
            yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(counts, pa.binary())], ["slice", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for number, pieces in groupby(rows, key=lambda row: row[0]):
            once, several = np.zeros((2, 1 << SLICE_BITS), bool)
            for _, piece in pieces:
                marked = np.frombuffer(piece, "<u4")
                at = marked & (SEVERAL - 1)
                several[at] |= once[at] | (marked >= SEVERAL)
                once[at] = True
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(several).tobytes()])], ["slice", "bits"])

    counted = texts.mapInArrow(count, "slice int, counts binary").repartition("slice").sortWithinPartitions("slice")
    bits = np.zeros((2 << (CELL_BITS - SLICE_BITS), (1 << SLICE_BITS) // 8), np.uint8)
    for row in counted.mapInArrow(merge, "slice int, bits binary").collect():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(2, -1)


def maybe_repeated(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether both rows of the sketch count a key more than once."""
    found = np.ones(len(keys), bool)
    for row in range(2):
        at = cells(keys, row)
        found &= (bits[row][at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def candidates(texts: DataFrame, bits: Broadcast) -> DataFrame:
    """The windows that may occur in several documents, each once for a document: its two hashes and the doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, most_bytes=1_000_000)):
            hashes, checks, owners = [], [], []
            for doc_id, text in zip(*(c.to_pylist() for c in part.select(["doc_id", "text"]).columns), strict=True):
                windows = Windows(text)
                open_ = maybe_repeated(windows.keys(), bits.value)
                if open_.any():
                    first, second = windows.hashes()
                    found, at = np.unique(first[open_], return_index=True)
                    hashes.append(found.view(np.int64))
                    checks.append((second[open_][at] >> np.uint64(33)).astype(np.int32))
                    owners.append(np.full(len(found), doc_id))
            if hashes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (hashes, checks, owners)], ["hash", "check", "doc_id"])

    return texts.mapInArrow(run, "hash long, check int, doc_id long")


def repeats(windows: DataFrame) -> DataFrame:
    """For each doc_id the hashes of its windows that a smaller doc_id has too.

    A window that very many documents hold is aggregated before it moves, and adaptive execution
    splits its rows in the join. A document's list is never longer than its text.
    """
    firsts = windows.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    found = windows.join(firsts.where("first < last").drop("last"), ["hash", "check"]).where("doc_id > first")
    return found.groupBy("doc_id").agg(F.collect_list("hash").alias("repeated"))


OUTPUT = "doc_id long, n_words long, n_removed long, text string"


def cleaned(rows: list[tuple]) -> pa.RecordBatch:
    """Results for (doc_id, text, hashes of repeated windows)."""
    found = []
    for doc_id, text, repeated in rows:
        if not repeated:
            words = words_of(text)
            found.append((doc_id, len(words), 0, b" ".join(words).decode()))
            continue
        windows = Windows(text)
        starts = np.flatnonzero(np.isin(windows.hashes()[0], np.array(repeated, np.int64).view(np.uint64)))
        edges = np.zeros(len(windows.words) + 1, np.int64)
        edges[starts] += 1
        edges[starts + WINDOW] -= 1
        kept = [*compress(windows.words, np.cumsum(edges) == 0)]
        found.append((doc_id, len(windows.words), len(windows.words) - len(kept), b" ".join(kept).decode()))
    types = [pa.int64()] * 3 + [pa.string()]
    columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove from each text the words of every 50-word window that also starts in a document with a smaller doc_id.

    Windows are judged on the texts as given. Returns doc_id, n_words, n_removed and text, whose
    remaining words are joined by one space, for every row. Words end at ASCII white space and
    compare exactly. Null and empty texts have no words. Rows without a doc_id lose nothing and take
    nothing from others; rows with equal doc_ids take nothing from each other. Other columns are ignored.
    """
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    known = texts.where("doc_id is not null")
    bits = documents.sparkSession.sparkContext.broadcast(sketch(known))

    def unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split(batches, False):
            yield cleaned([(*row, None) for row in rows])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split(batches, True):
            ids, found = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["doc_id", "text"])

    def split(batches: Iterator[pa.RecordBatch], wanted: bool) -> Iterator[list[tuple]]:
        """The rows that have windows for the exact search, or the others."""
        for part in (part for batch in batches for part in text_slices(batch)):
            rows = zip(*(c.to_pylist() for c in part.columns), strict=True)
            chosen = [row for row in rows if wanted == (row[0] is not None and bool(maybe_repeated(Windows(row[1]).keys(), bits.value).any()))]
            if chosen:
                yield chosen

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            yield cleaned([*zip(*(c.to_pylist() for c in part.columns), strict=True)])

    # only texts with windows for the exact search are shuffled
    marked = texts.mapInArrow(shared, "doc_id long, text string").join(repeats(candidates(known, bits)), "doc_id", "left")
    return texts.mapInArrow(unshared, OUTPUT).unionAll(marked.select("doc_id", "text", "repeated").mapInArrow(remove, OUTPUT))


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words, removed words and a digest of the remaining text of all documents."""
    found = drop_repeated_passages(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
