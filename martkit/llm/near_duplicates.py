"""Near-duplicate detection with a multi-index over MinHash signatures.

A text's signature has 32 places of 16 bits; two texts agree in a place about as often as
their word shingles overlap. The places form 8 chunks of 4. By the pigeonhole principle,
signatures that differ in at most 15 places have a chunk with at most one error. So every
chunk is filed four times, each time without one of its places, and all such pairs meet
under a common key. (Texts at a similarity of 0.75 miss each other once in 45,000 pairs.)

Under a key, signatures are compared first. Only texts with a partner within 15 places are
fetched, and their full shingle sets decide. The texts under a large key are cut into parts of
bounded size that all share one text. Near copies of it are connected at once, so a group of
copies costs in proportion to its size; only texts that stay outside are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import member_filter, read_table, staged, text_slices
from martkit.llm.components import connected_components

CHUNKS, WIDTH, WORDS = 8, 4, 5
#: Signatures of linked texts differ in at most this many places.
MOST_ERRORS = 2 * CHUNKS - 1
#: Odd multipliers, one for each place of a signature.
MULTIPLIERS = np.random.default_rng(5).integers(1, 2**62, CHUNKS * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A part of the texts under a key holds about these numbers of texts and shingles.
PART_TEXTS, PART_SHINGLES = 1000, 1_000_000


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's 5-word runs; of all its words if they are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - WORDS + 1)
    found = np.full(count, min(len(words), WORDS), np.uint64)
    for i in range(min(len(words), WORDS)):
        found = (found ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return np.unique(found)


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest shingle in each of 32 random orders."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(hashes), 10_000):
        least = np.minimum(least, (hashes[first : first + 10_000, None] * MULTIPLIERS).min(0))
    return (least * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(48)).astype(np.int32)


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_key (equal for equal shingle sets) and places of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = [shingles(text) for text in part.column("text").to_pylist()]
                columns = [
                    part.column("doc_id"),
                    part.column("text_hash"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_key", "places"])

    return documents.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_key binary, places array<int>")


def index_keys() -> F.Column:
    """The 32 keys of a signature: each chunk without each of its places."""
    keys = []
    for chunk in range(CHUNKS):
        for error in range(WIDTH):
            rest = [F.col("places")[chunk * WIDTH + i] for i in range(WIDTH) if i != error]
            keys.append(F.xxhash64(F.lit(chunk * WIDTH + error), *rest))
    return F.array(*keys)


def part_links(ids: list[bytes], sets: list[np.ndarray], percent: int) -> list[tuple[bytes, bytes]]:
    """Links that connect whatever texts of a part are linked, one fewer than texts at most."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = owners[order]  # of each shingle, one after the other
    ends = np.cumsum(np.bincount(shingle))
    starts = ends - np.bincount(shingle)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    left, links = set(range(len(sets))), []
    while left:
        reached = [left.pop()]
        while reached and left:
            i = reached.pop()
            own = shingle[bounds[i] : bounds[i + 1]]
            common = np.bincount(np.concatenate([holders[starts[s] : ends[s]] for s in own]), minlength=len(sets))
            alike = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
            new = left.intersection(alike.tolist())
            left -= new
            reached += new
            links += [(ids[i], ids[j]) for j in new]
    return links


def have_partner(places: np.ndarray) -> np.ndarray:
    """Which signatures of a part have another one within ``MOST_ERRORS`` places."""
    found = np.zeros(len(places), bool)
    for first in range(0, len(places), 64):
        alike = (places[first : first + 64, None] == places).sum(2) >= places.shape[1] - MOST_ERRORS
        found[first : first + 64] = alike.sum(1) > 1
    return found


def rows_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each part, whose first two columns are its key and number."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, found in groupby(rows, key=lambda row: row[:2]):
        yield [*found]


def together(rows: DataFrame) -> DataFrame:
    return rows.repartition("key", "part").sortWithinPartitions("key", "part")


def compare_parts(parts: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links a, b within the parts, confirmed on full shingle sets. ``parts`` holds key, part and set_key."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_by_part(batches):
            near = [*compress(rows, have_partner(np.array([row[-1] for row in rows], np.uint16)))]
            if near:
                columns = [*zip(*near, strict=True)][:-1]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_by_part(part for batch in batches for part in text_slices(batch)):
            ids, sets = zip(*((set_key, shingles(text)) for *_, set_key, text in rows), strict=True)
            if links := part_links(ids, sets, percent):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*links, strict=True)], ["a", "b"])

    names, types = ["key", "part", "set_key", "doc_id", "text_hash"], [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    signed = parts.join(classes, "set_key").select(*names, "places")
    near = staged(together(signed).mapInArrow(prune, "key long, part long, set_key binary, doc_id long, text_hash long"))
    # most texts have no near copy: they are left out while they are read, so they are never shuffled
    wanted = texts.where(member_filter(near.select("doc_id"))(F.col("doc_id"))).dropDuplicates(["doc_id", "text_hash"])
    placed = near.join(wanted, ["doc_id", "text_hash"]).select("key", "part", "set_key", "text")
    return staged(together(placed).mapInArrow(link, "a binary, b binary"))


def link_similar(texts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links a, b between different shingle sets, enough to connect all linked ones.

    ``classes`` holds one row for each distinct set, with the doc_id and text_hash of a text that has it.
    """
    keys = classes.select("set_key", "n_shingles", F.explode(index_keys()).alias("key"))
    buckets = keys.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.min("set_key").alias("hub"), F.bit_xor(F.xxhash64("set_key")).alias("members")
    )
    # a few copies mostly meet under many keys; one key for each set of members is enough
    buckets = buckets.where("n > 1").groupBy("n", "members", "total").agg(F.min(F.struct("key", "hub")).alias("one"))
    parts = F.ceil(F.greatest(F.col("n") / PART_TEXTS, F.col("total") / PART_SHINGLES)).alias("parts")
    buckets = staged(buckets.select("one.*", parts))
    part = F.expr("pmod(xxhash64(set_key, key), parts)")
    members = staged(keys.join(buckets, "key").select("key", "set_key", "parts", part.alias("part")))
    hubs = buckets.where("parts > 1").select("key", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), F.col("hub").alias("set_key"))
    links = compare_parts(members.select(hubs.columns).unionAll(hubs), classes, texts, percent)

    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    labels = connected_components(links)
    group = F.coalesce("component", "set_key").alias("group")
    large = staged(large.join(labels, F.col("set_key") == F.col("node"), "left").select("key", "set_key", "parts", "part", group))
    sizes = large.groupBy("key", "group").count()
    main = sizes.groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.sum("count").alias("n"), F.max("count").alias("most"))
    main = main.where("most < n").select("key", "main", F.ceil((F.col("n") - F.col("most")) / PART_TEXTS).alias("rows"))
    split = large.join(main, "key")
    # a grid of parts: each row of it takes some texts outside the main group, each column some of all texts
    row = F.expr("pmod(xxhash64(set_key), rows)")
    outside = split.where("group != main").select("key", F.explode(F.expr("sequence(0L, parts - 1)")).alias("at"), "set_key", row.alias("row"), "parts")
    everyone = split.select("key", F.col("part").alias("at"), "set_key", F.explode(F.expr("sequence(0L, rows - 1)")).alias("row"), "parts")
    grid = outside.unionAll(everyone).selectExpr("key", "row * parts + at part", "set_key").distinct()
    return links.unionAll(compare_parts(grid, classes, texts, percent))


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group texts whose 5-word shingle sets overlap by at least ``percent`` of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and
    kept (whether that is the text itself), one row per input row. Texts without words are
    linked with nothing. Rows without a doc_id are linked with nothing, have no
    component_id and are kept. Repeated rows get equal results; different texts under one
    doc_id are judged each on their own. Other columns are ignored.
    """
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").withColumn("text_hash", F.xxhash64("text"))
    signed = staged(signatures(texts))
    linked = signed.where("doc_id is not null and set_key is not null")
    first = F.min(F.struct("doc_id", "text_hash", "n_shingles", "places")).alias("first")
    classes = staged(linked.groupBy("set_key").agg(first).select("set_key", "first.*"))
    components = connected_components(link_similar(texts, classes, percent))
    grouped = components.join(classes, F.col("node") == F.col("set_key")).select("set_key", "component", "doc_id")
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("least"))
    labels = grouped.join(least, "component").select("set_key", "least")
    labels = classes.select("set_key", "doc_id").join(labels, "set_key", "left").select("set_key", F.coalesce("least", "doc_id").alias("least"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return signed.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The documents without all but one of each near-duplicate group, with all their columns.

    Of the rows that share a doc_id, one is left. Rows without a doc_id all stay.
    """
    copies = near_duplicates(documents, percent).where("not kept").select("doc_id")
    left = documents.join(copies.distinct(), "doc_id", "left_anti").select(documents.columns)
    # only the rows of repeated ids are brought together, so other texts are not shuffled for it
    repeated = staged(documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    single = left.join(repeated, "doc_id", "left_anti").select(documents.columns)
    return single.unionByName(left.join(repeated, "doc_id", "left_semi").select(documents.columns).dropDuplicates(["doc_id"]))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the near duplicates among all documents."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
