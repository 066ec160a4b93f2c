"""Token ids in compressed binary blocks with random access to single documents.

A store is a folder of Parquet files. Each row is a block: the documents of a run of
ascending doc_ids, each compressed on its own with one shared zstandard dictionary, and an
index of where each document's frame begins. Row-group statistics on the first and last
doc_id lead a reader to a block; the index and the dictionary open just one document of it.
The dictionary lies beside the blocks, and every block names it by its hash.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.common import SegmentCache, read_table, text_slices
from martkit.session import ensure_checkpoint_dir

BLOCK_SCHEMA = (
    "part int, tokens_before long, first_doc_id long, last_doc_id long, doc_ids array<long>, n_tokens array<int>, "
    "offsets array<long>, frames binary, n_block_tokens long, dictionary string"
)

#: Characters of all texts together from which a dictionary is trained.
SAMPLE_CHARS = 8_000_000
#: How byte-level vocabularies write a space.
SPACE = "\u0120"


@lru_cache(maxsize=1)
def library_encoder(path: str) -> SegmentCache:
    """The ``tokenizers`` library behind a cache of word segments, one for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores run other tasks
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    vocabulary = tokenizer.get_vocab()
    has_space = np.zeros(max(vocabulary.values()) + 1, bool)
    has_space[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True

    def encode_texts(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in found]

    def encode_words(words: list[str]) -> list[bytes]:
        """Encode many words as one text, and cut its ids where a token begins with a space."""
        found: list[bytes] = []
        for joined in encode_texts(["".join(words[first : first + 1000]) for first in range(0, len(words), 1000)]):
            cuts = (4 * np.flatnonzero(has_space[np.frombuffer(joined, "<u4")])).tolist()
            found += [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)], strict=True)]
        return found

    return SegmentCache(encode_texts, encode_words)


def train_dictionary(documents: DataFrame, tokenizer_path: str, sample_rows: int = 400, size: int = 32_768) -> bytes:
    """A zstandard dictionary from the ids of at most ``sample_rows`` documents.

    They are chosen by a hash of their doc_id over the whole table, and their whole texts
    are used as long as these hold ``SAMPLE_CHARS`` characters in all. The dictionary only
    affects how small the frames get. Empty if the rows are too few to train one.
    """
    lengths = documents.where("doc_id is not null and text != ''").groupBy("doc_id").agg(F.max(F.length("text")).alias("n"))
    chosen, total = [], 0
    for row in lengths.orderBy(F.xxhash64("doc_id")).limit(sample_rows).collect():
        if total + row.n <= SAMPLE_CHARS:
            chosen.append(row.doc_id)
            total += row.n
    rows = documents.where(F.col("doc_id").isin(chosen) & (F.col("text") != "")).dropDuplicates(["doc_id"])
    texts = [row.text for row in rows.orderBy("doc_id").collect()]
    samples = list(library_encoder(tokenizer_path).encode(pa.array(texts, pa.string())))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_store(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, docs_per_block: int = 512) -> None:
    """Encode all texts, append ``end_id`` to each, and write them to ``path`` by ascending doc_id.

    A null text counts as empty and holds the end id alone. Rows without a doc_id come
    first; repeated rows are all kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    trained = train_dictionary(rows, tokenizer_path)
    name = hashlib.sha256(trained).hexdigest()
    shared = spark.sparkContext.broadcast(trained)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(shared.value))
        encoder, part, before = library_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for run in text_slices(batch):
                encoded = encoder.encode(run.column("text"))
                for first in range(0, run.num_rows, docs_per_block):
                    piece = run.slice(first, docs_per_block)
                    lengths, frames = [], []
                    for ids in islice(encoded, piece.num_rows):
                        lengths.append(len(ids) // 4 + 1)
                        frames.append(compressor.compress(ids + end))
                    doc_ids = piece.column("doc_id").to_pylist()
                    offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
                    row = [part, before, doc_ids[0], doc_ids[-1], doc_ids, lengths, offsets, b"".join(frames), sum(lengths), name]
                    before += sum(lengths)
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    names = [column.split(" ")[0] for column in BLOCK_SCHEMA.split(", ")]
    types = [pa.int32(), *[pa.int64()] * 3, pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.string()]
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(name, bytearray(trained))], "name string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")


def read_dictionary(path: str, spark: SparkSession) -> bytes:
    """The store's dictionary, checked against the hash it is named by."""
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(row.content).hexdigest() != row.name:
        raise ValueError(f"the dictionary of {path} does not match its hash")
    return bytes(row.content)


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The token ids of one document, from its block alone; None if the store lacks it."""
    near = spark.read.parquet(f"{path}/blocks").where(F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id")))
    row = near.where(F.array_contains("doc_ids", F.lit(doc_id))).first()
    if row is None:
        return None
    at = row.doc_ids.index(doc_id)
    end = [*row.offsets, len(row.frames)][at + 1]
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(read_dictionary(path, spark)))
    return np.frombuffer(opener.decompress(row.frames[row.offsets[at] : end]), "<u4").tolist()


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read every document of a store back: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is the crc32 of
    its ids as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    shared = spark.sparkContext.broadcast(read_dictionary(path, spark))
    # one row for each writing task: tasks number their rows from 0, so only their totals need a running sum
    totals = blocks.groupBy("part").agg(F.sum("n_block_tokens").alias("n"))
    starts = totals.selectExpr("part", "sum(n) over (order by part) - n as part_start")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["n_tokens"], np.int64)
                starts = row["part_start"] + row["tokens_before"] + np.cumsum(lengths) - lengths
                ends = [*row["offsets"][1:], len(row["frames"])]
                sums = [zlib.crc32(opener.decompress(row["frames"][a:b])) for a, b in zip(row["offsets"], ends, strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = blocks.join(F.broadcast(starts), "part").select("part_start", "tokens_before", "doc_ids", "n_tokens", "offsets", "frames")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as 50k byte-level BPE ids, each closed by id 2, and read them back."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_store(read_table(spark, source_dir, "documents"), path, tokenizer_path, end_id=2)
    return read_token_index(spark, path)
