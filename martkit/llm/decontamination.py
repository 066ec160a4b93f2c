"""Benchmark decontamination by pigeonhole edit matching.

A test item with an error budget of k edits is cut into k + 1 pieces. Wherever the item
occurs with at most k edits, at least one piece occurs unchanged. An automaton over all
pieces finds these hits in one pass over each document, and Myers' bit-parallel edit
distance verifies the item around each hit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import read_table, text_slices

NO_LETTERS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower case, with single spaces for everything but letters and digits."""
    return NO_LETTERS.sub(" ", (text or "").lower()).strip()


def edit_distances(item: str, text: str) -> Iterator[int]:
    """The edit distance between ``item`` and each beginning of ``text``, from one letter on (Myers' bit vectors)."""
    places: defaultdict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        places[letter] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = every, 0, len(item)
    for letter in text:
        equal = places.get(letter, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (every & ~(across | up)), up & across
        score += bool(rise & last) - bool(fall & last)
        yield score
        rise, fall = rise << 1 | 1, fall << 1
        up = every & (fall | ~(vertical | rise))
        down = rise & vertical


def least_distance(item: str, text: str, starts: range, budget: int) -> int:
    """The least edit distance between ``item`` and a run of whole words of ``text``; ``budget`` + 1 if it is larger.

    The run begins within ``starts``. ``text`` begins and ends with a space.
    """
    best = budget + 1
    for start in starts:
        if text[start - 1] != " ":
            continue
        part = text[start : start + len(item) + best]
        for end, distance in enumerate(edit_distances(item, part[:-1]), start + 1):
            if distance < best and text[end] == " ":
                best = distance
    return best


class ItemMatcher:
    """Finds test items in texts, each with at most ``len(item) * error_rate`` edits."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self.items = [(item_id, item, int(len(item) * error_rate)) for item_id, text in items if (item := plain(text))]
        pieces: defaultdict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, item, budget) in enumerate(self.items):
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces[item[start:end]].append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """item_id and least edit distance of every item that the text holds within its budget."""
        text, found, tried = f" {plain(text)} ", {}, set()
        if not self.items:
            return found
        for end, (length, owners) in self.automaton.iter(text):
            for n, offset in owners:
                item_id, item, budget = self.items[n]
                start = end + 1 - length - offset
                place = start // (budget + 1)
                if found.get(item_id) == 0 or (n, place) in tried:
                    continue
                tried.add((n, place))
                # hits of one place are verified together; edits before a hit shift the item's beginning by the budget at most
                first = place * (budget + 1)
                starts = range(max(1, first - budget), min(first + 2 * budget + 1, len(text) - 1))
                if f" {item} " in text[starts.start - 1 : starts.stop + len(item) + 1]:
                    distance = 0
                else:
                    distance = least_distance(item, text, starts, budget) if budget else 1
                if distance <= budget:
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, block_chars: int = 20_000_000
) -> DataFrame:
    """Every pair of a document and a test item that it holds: doc_id, item_id, distance.

    An item may differ by ``error_rate`` edits per character after both are put in lower
    case without punctuation, and it must take up whole words. Items go to the executors in
    blocks of ``block_chars`` characters, each matched against all documents; the driver passes
    them on one after the other and keeps none. Null or empty texts and items
    match nothing; repeated rows give one pair. Other columns are ignored.
    """
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")

    def blocks() -> Iterator[list[tuple[int, str]]]:
        block, size = [], 0
        for item in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
            if size and size + len(item.text) > block_chars:
                yield block
                block, size = [], 0
            block.append((item.item_id, item.text))
            size += len(item.text)
        yield block

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = ItemMatcher(shared.value, error_rate)
            for batch in batches:
                for part in text_slices(batch):
                    ids, texts = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
                    pairs = [(i, *pair) for i, text in zip(ids, texts, strict=True) for pair in matcher.find(text).items()]
                    columns = zip(*pairs, strict=True) if pairs else ([], [], [])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "distance"])

        return rows.mapInArrow(run, "doc_id long, item_id long, distance long")

    found = reduce(DataFrame.unionAll, map(search, blocks()))
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The documents that hold no test item, with all their columns; rows without a doc_id stay."""
    found = find_benchmark_items(documents, benchmark, error_rate).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all documents for all benchmark items."""
    return find_benchmark_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
