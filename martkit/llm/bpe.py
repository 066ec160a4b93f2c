"""Byte-pair encoding and decoding by speculation and verification.

A greedy longest match proposes the tokens of each word. A proposal is right if every
adjacent pair of its tokens is what byte-pair merging makes of the pair's own text, so one
vectorised check over the distinct pairs of a batch verifies all words at once. Only words
that hold a failing pair go through exact merging.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from martkit.llm.common import SegmentCache, read_table, text_slices

#: How byte-level tokenizers split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, mapped to the byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairCoder:
    """Encodes as the ``tokenizers`` library does with a byte-level BPE file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.token_of = {i: token for token, i in self.ids.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = [(self.ids[to_bytes(a)], self.ids[to_bytes(b)]) for a, b in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.results = [self.ids[self.token_of[a] + self.token_of[b]] for a, b in pairs]
        self.longest = max(map(len, self.ids))
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.token_of |= {i: content.encode() for content, i in self.added.items()}
        self.added_pattern = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self.size = max(self.token_of) + 1
        self.fits: dict[int, bool] = {}
        self.cache = SegmentCache(self.encode_segments)

    def merge(self, word: bytes) -> list[int]:
        """Exact byte-pair merging: always the leftmost pair of the lowest rank."""
        ids: list[int | None] = [self.ids[word[i : i + 1]] for i in range(len(word))]
        if len(ids) <= 48:
            return self.merge_short(ids)
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        queue = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has merged with another neighbour
            ids[i], ids[j], after[i] = self.results[rank], None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in self.ranks:
                    heapq.heappush(queue, (self.ranks[ids[a], ids[b]], a, ids[a], ids[b]))
        return [i for i in ids if i is not None]

    def merge_short(self, ids: list[int]) -> list[int]:
        """The same for few tokens, where searching a list costs less than keeping a queue."""
        none = len(self.results)
        ranks = [self.ranks.get(pair, none) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (best := min(ranks)) != none:
            i = ranks.index(best)
            ids[i : i + 2] = [self.results[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = self.ranks.get((ids[i], ids[i + 1]), none)
        return ids

    def propose(self, word: bytes) -> list[int]:
        """Tokens by greedy longest match."""
        found, start = [], 0
        while start < len(word):
            end = min(len(word), start + self.longest)
            while (token := self.ids.get(word[start:end])) is None:
                end -= 1
            found.append(token)
            start = end
        return found

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word: proposals, with exact merging where a pair fails."""
        if len(self.fits) > 300_000:
            self.fits.clear()  # so that it stays small however many texts a worker sees
        proposals = [self.propose(word) for word in words]
        # a word of one token is checked as the pair of that token and nothing
        lengths = np.fromiter(map(len, proposals), np.int64, len(proposals))
        tokens = np.fromiter((token for p in proposals for token in p), np.int64, lengths.sum())
        ends = np.cumsum(lengths)
        follower = np.append(tokens[1:], 0)
        follower[ends - 1] = self.size
        codes, where = np.unique(tokens * (self.size + 1) + follower, return_inverse=True)
        for code in codes.tolist():
            if code not in self.fits:
                left, right = divmod(code, self.size + 1)
                pair = [left] if right == self.size else [left, right]
                self.fits[code] = self.merge(b"".join(self.token_of[i] for i in pair)) == pair
        fits = np.fromiter((self.fits[code] for code in codes.tolist()), bool, len(codes))[where]
        good = np.logical_and.reduceat(fits, ends - lengths) if len(words) else []
        return [p if ok else self.merge(word) for p, ok, word in zip(proposals, good, words, strict=True)]

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """Ids as little-endian 32-bit numbers, one ``bytes`` for each segment."""
        parts: list[list[str | int]] = []
        for segment in segments:
            parts.append(found := [])
            start = 0
            for match in self.added_pattern.finditer(segment):
                found += [*WORDS.findall(segment[start : match.start()]), self.added[match[0]]]
                start = match.end()
            found += WORDS.findall(segment[start:])
        words = list({part for found in parts for part in found if isinstance(part, str)})
        known: dict[str | int, bytes] = dict(zip(words, (np.array(ids, "<u4").tobytes() for ids in self.encode_words([w.encode() for w in words])), strict=True))
        known |= {i: np.array([i], "<u4").tobytes() for i in self.added.values()}
        return [b"".join(map(known.__getitem__, found)) for found in parts]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; a null counts as empty."""
        for ids in self.cache.encode(texts):
            yield np.frombuffer(ids, "<u4")


@lru_cache(maxsize=1)
def coder(path: str) -> BytePairCoder:
    """One coder for each Python worker, with what it has learnt about pairs and words."""
    return BytePairCoder(path)


@lru_cache(maxsize=1)
def token_bytes(path: str) -> pa.BinaryArray:
    """What each token id stands for; decoding needs none of the merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    tokens = {i: bytes(map(letters.__getitem__, token)) for token, i in spec["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())


def decode_lists(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.StringArray:
    """The text of each list of token ids; bytes that are no UTF-8 become U+FFFD."""
    pieces = tokens.take(ids.flatten())
    # the pieces lie one after the other, so a text is the bytes between its first and its last piece
    bounds = np.frombuffer(pieces.buffers()[1], np.int32)[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
    texts = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.tobytes()), pieces.buffers()[2]])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ids, the token ids of the text, one row per input row.

    A null text counts as empty and has no ids; repeated rows give repeated results; other
    columns are ignored. ``tokenizer_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, most_bytes=2_000_000):
                found = [*bpe.encode(part.column("text"))]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, ids and text, the text that the token ids stand for, one row per input row.

    Null ids become an empty list. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch, "ids", 2_000_000):
                yield pa.RecordBatch.from_arrays([*part.columns, decode_lists(part.column("ids"), tokens)], ["doc_id", "ids", "text"])

    rows = encoded.selectExpr("cast(doc_id as long) doc_id", "coalesce(cast(ids as array<int>), cast(array() as array<int>)) ids")
    return rows.mapInArrow(run, "doc_id long, ids array<int>, text string")


def bpe_round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of every text encoded and decoded again, to compare with other coders.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8), one row per input row.
    """
    return decode_ids(encode_texts(documents, tokenizer_path), tokenizer_path).selectExpr(
        "doc_id",
        "cast(size(ids) as long) n_tokens",
        "sha2(array_join(cast(ids as array<string>), ','), 256) ids_sha256",
        "sha2(text, 256) decoded_sha256",
    )


def bpe_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of all documents with the 50k byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe_round_trip(read_table(spark, source_dir, "documents"), path)
