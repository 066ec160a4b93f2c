"""Language-model scores from a weighted backoff automaton over word n-grams.

The automaton has a root and a state for every n-gram shorter than its order. An arc from a
state stands for a word seen after it in training, with its smoothed probability. A word not
seen there takes the state's failure arc to the next shorter state, at its price, and goes on
from that. A text starts in the state of the end token, and is read once from left to right.

The model grows with the corpus and is never held in one place. Documents are dealt to
blocks; each block asks for the counts of just the n-grams that it holds, which are summed
over all blocks shard by shard, and then walks its texts through that part of the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import in_fold, read_table, staged

#: The token that closes every text; words are never empty.
END = np.uint64(xxhash.xxh3_64_intdigest(b""))
BLOCK_CHARS = 8_000_000
#: Which of 56 hash bits tell n-grams apart. Words are counted exactly; among billions of longer
#: n-grams some thousand share their bits, and a lowest byte of zeros takes no room when compressed.
WORD_BITS, GRAM_BITS = np.uint64(2**56 - 1), np.uint64(2**56 - 2**8)
#: Words of the longest n-grams.
ORDER = 3
#: Backoff weights to choose from: how many sightings of a state its own arcs weigh up against its failure arc.
WEIGHTS = 2.0 ** np.arange(-6, 17)


class BlockTokens:
    """The tokens of a block's texts, and for each length up to ``order`` its distinct n-grams in ascending order.

    A word is known by 56 bits of a hash, a longer n-gram by the upper 48 of them. One that would begin before its text begins with the end token.
    """

    def __init__(self, texts: list[str | None], order: int) -> None:
        # on bytes, lower() changes A-Z only and split() takes ASCII white space only
        words = [(text or "").encode("utf-8", "replace").lower().split() for text in texts]
        self.lengths = np.array([len(w) + 1 for w in words])
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        tokens = np.empty(self.ends[-1], np.uint64)
        tokens[self.ends - 1] = END
        rest = np.ones(len(tokens), bool)
        rest[self.ends - 1] = False
        tokens[rest] = np.fromiter((xxhash.xxh3_64_intdigest(w) for text in words for w in text), np.uint64, rest.sum())
        self.grams, self.places = [], []
        hashes = tokens
        for length in range(1, order + 1):
            if length > 1:
                state = self.before(hashes, END)
                hashes = (state * np.uint64(0x9E3779B97F4A7C15)) ^ (state >> np.uint64(29)) ^ tokens * np.uint64(0xC2B2AE3D27D4EB4F)
            grams, places = np.unique(hashes >> np.uint64(8) & (WORD_BITS if length == 1 else GRAM_BITS), return_inverse=True)
            self.grams.append(grams)
            self.places.append(places)

    def before(self, values: np.ndarray, at_start: np.generic) -> np.ndarray:
        """The value of the token before each token; ``at_start`` for the first one of a text."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = at_start
        return shifted


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as their lowest bytes, then their next ones and so on: high bytes, mostly zero, compress to nothing."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def count_grams(documents: DataFrame, shards: int, order: int) -> DataFrame:
    """The training counts of every n-gram of each block: block, length, shard and counts.

    Shards are ranges of n-grams; counts follow the ascending order of the block's own n-grams in
    the shard. The sums over all rows of a length describe its n-grams in training: n_distinct,
    n_tokens, n_once (those seen once) and, for each of ``WEIGHTS``, unseen: how many tokens the
    model expects to take the failure arcs of these n-grams' states.
    """

    def ask(table: pa.Table) -> pa.Table:
        tokens, block = BlockTokens(table.column("text").to_pylist(), order), table.column("block")[0].as_py()
        training = np.repeat(~np.array(table.column("held_out").to_pylist(), bool), tokens.lengths)
        rows = []
        for length, (grams, places) in enumerate(zip(tokens.grams, tokens.places, strict=True), 1):
            counts = np.bincount(places[training], minlength=len(grams))
            shard = (grams >> np.uint64(24)) * np.uint64(shards) >> np.uint64(32)
            for part in np.split(np.arange(len(grams)), np.flatnonzero(np.diff(shard)) + 1):
                gaps = np.diff(grams[part], prepend=np.uint64(0))
                rows.append((block, length, int(shard[part[0]]), packed(gaps), packed(counts[part])))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), asked, strict=True)], ["block", "length", "shard", "gaps", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        grams = [np.cumsum(unpacked(gaps), dtype=np.uint64) for gaps in table.column("gaps").to_pylist()]
        counts = np.concatenate([unpacked(c) for c in table.column("counts").to_pylist()])
        _, places = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(places, counts)
        answers = np.split(totals[places], np.cumsum([len(g) for g in grams])[:-1])
        size, times = np.unique(totals, return_counts=True)
        unseen = [float((times * size * weight / (size + weight)).sum()) for weight in WEIGHTS]
        once = np.arange(len(grams)) == 0  # the shard's own sums stand in one of its rows
        sums = [pa.array(once * int(value), pa.int64()) for value in ((totals > 0).sum(), totals.sum(), (totals == 1).sum())]
        expected = pa.array([unseen if first else [0.0] * len(WEIGHTS) for first in once], pa.list_(pa.float64()))
        keys = (table.column(c) for c in ("block", "length", "shard"))
        return pa.table([*keys, pa.array([packed(a) for a in answers]), *sums, expected], names)

    asked = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    names = ["block", "length", "shard", "counts", "n_distinct", "n_tokens", "n_once", "unseen"]
    requests = documents.groupBy("block").applyInArrow(ask, "block long, length int, shard long, gaps binary, counts binary")
    schema = "block long, length int, shard long, counts binary, n_distinct long, n_tokens long, n_once long, unseen array<double>"
    return requests.groupBy("shard", "length").applyInArrow(answer, schema)


def fitted_weights(once: list[int], unseen: list[list[float]]) -> list[float]:
    """The backoff weight of the states of each length, from sums over n-grams of length 1, 2 and so on.

    As many tokens should take failure arcs as new n-grams are to be expected, and that is how
    many one word longer were seen just once in training (the Good-Turing estimate).
    """
    return [float(2 ** np.interp(seen, expected, np.log2(WEIGHTS))) for seen, expected in zip(once[1:], unseen, strict=False)]


def score_texts(documents: DataFrame, held_out: F.Column, order: int = ORDER) -> DataFrame:
    """Score every text with a model of all texts that are not held out, one row per input row.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (seen in training),
    train_tokens, base_score (add-half single-word model) and score (the automaton with n-grams of
    up to ``order`` words), both log10 probabilities. A null or empty text is its end token alone.
    Repeated rows count, and are scored, each on its own. Other columns are ignored.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held_out.alias("held_out")
    )
    blocks = int((rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    dealt = rows.withColumn("block", F.expr(f"pmod(xxhash64(doc_id, text), {blocks}L)"))
    counts = staged(count_grams(dealt, blocks, order))
    unseen = F.array(*[F.sum(F.col("unseen")[i]) for i in range(len(WEIGHTS))])
    sums = counts.groupBy("length").agg(F.sum("n_distinct"), F.sum("n_tokens"), F.sum("n_once"), unseen).orderBy("length").collect()
    _, distinct, train_tokens, *_ = sums[0] if sums else (1, 0, 0)
    weights = fitted_weights([row[3] for row in sums], [row[4] for row in sums])
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def walk(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = BlockTokens(texts.column("text").to_pylist(), order)
        found = answers.select(["length", "shard", "counts"]).sort_by([("length", "ascending"), ("shard", "ascending")]).to_pylist()
        seen = [
            np.concatenate([unpacked(row["counts"]) for row in found if row["length"] == length])[places].astype(np.int64)
            for length, places in enumerate(tokens.places, 1)
        ]
        root = arcs = (seen[0] + 0.5) / (train_tokens + 0.5 * (distinct + 1))
        n_texts = seen[0][tokens.ends[0] - 1]  # how often the end token's state was left
        for shorter, longer, weight in zip(seen, seen[1:], weights, strict=False):
            # without a sighting, what is left is the failure arc and the shorter state's arc
            arcs = (longer + weight * arcs) / (tokens.before(shorter, n_texts) + weight)
        total = lambda values: np.add.reduceat(values, tokens.starts)
        known = total((seen[0] > 0).astype(np.int64))
        columns = [tokens.lengths, known, np.full(len(tokens.ends), train_tokens), total(np.log10(root)), total(np.log10(arcs))]
        return pa.table([texts.column("doc_id"), texts.column("held_out"), *map(pa.array, columns)], [c.split()[0] for c in schema.split(", ")])

    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(walk, schema)


def language_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    return score_texts(read_table(spark, source_dir, "documents"), in_fold(F.col("doc_id"), 5, 1))
