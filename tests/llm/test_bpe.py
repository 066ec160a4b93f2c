"""Encoding and storing token ids against the tokenizers library, on texts made up for the test."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martkit.llm.bpe import BytePairCoder, bpe_round_trip, decode_ids, encode_texts
from martkit.llm.token_store import read_document, read_token_index, train_dictionary, write_token_store

TEXTS = [
    None,
    "",
    "The quick brown fox, it's quick!",
    "  two  spaces \n\n and lines\t",
    "Größe coûteux año 日本語 ²½ \x1c \x85 \xa0 ​",
    "a <|endoftext|> b<|endoftext|>",
    " starts and <|endoftext|> ends with a space ",
    "one\n two three \x1cfour five\u3000 six seven\n",
    "many words here \u0120 and there\nwith lines\n",
    "ab" * 4000,
    "x" * 3000 + " " * 40,
    "The quick brown fox, it's quick!",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(spark):
    rows = [(50 - i, text, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def test_ids_equal_the_library(path):
    library = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, BytePairCoder(path).encode(pa.array(TEXTS)), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_round_trip_restores_every_text(documents, path):
    found = {row.doc_id: row for row in bpe_round_trip(documents, path).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert found[50 - i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert found[50].n_tokens == 0


def test_ids_and_decoded_texts_are_returned(documents, path):
    library = Tokenizer.from_file(path)
    encoded = encode_texts(documents, path)
    expected = {50 - i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(TEXTS)}
    assert {row.doc_id: row.ids for row in encoded.collect()} == expected
    assert {row.doc_id: row.text for row in decode_ids(encoded, path).collect()} == {50 - i: text or "" for i, text in enumerate(TEXTS)}
    digests = {row.doc_id: (row.n_tokens, row.ids_sha256) for row in bpe_round_trip(documents, path).collect()}
    assert digests == {i: (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()) for i, ids in expected.items()}


def test_cut_characters_and_missing_ids_are_decoded(spark, path):
    ids = Tokenizer.from_file(path).encode("a \U0001f9ff", add_special_tokens=False).ids
    encoded = spark.createDataFrame([(1, ids), (2, ids[:-1]), (3, None), (4, [])], "doc_id long, ids array<int>").coalesce(1)
    found = {row.doc_id: row.text for row in decode_ids(encoded, path).collect()}
    assert (found[1], found[3], found[4]) == ("a \U0001f9ff", "", "")
    assert found[2].startswith("a") and found[2].endswith("\ufffd")


def test_store_keeps_ascending_order_and_opens_single_documents(spark, documents, path, tmp_path):
    write_token_store(documents, f"{tmp_path}/s", path, end_id=2)
    library, start = Tokenizer.from_file(path), 0
    found = {row.doc_id: row for row in read_token_index(spark, f"{tmp_path}/s").collect()}
    for i, text in reversed([*enumerate(TEXTS)]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        row = found[50 - i]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert read_document(spark, f"{tmp_path}/s", 50 - i) == ids
        start += len(ids)
    assert read_document(spark, f"{tmp_path}/s", 7) is None


def test_dictionary_does_not_depend_on_the_order_of_rows(spark, path):
    rows = [(i, " ".join(f"{'red' if i < 600 else 'blue'} {i * k % 97}" for k in range(60))) for i in range(1200)]
    forward, backward = (spark.createDataFrame(r, "doc_id long, text string").coalesce(1) for r in (rows, rows[::-1]))
    assert train_dictionary(forward, path) == train_dictionary(backward, path) != b""


def test_empty_table(spark, documents, path, tmp_path):
    empty = documents.limit(0)
    assert bpe_round_trip(empty, path).count() == 0
    write_token_store(empty, f"{tmp_path}/e", path, end_id=2)
    assert read_token_index(spark, f"{tmp_path}/e").count() == 0


def test_coder_stays_small_however_many_words_it_sees():
    coder = BytePairCoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for batch in range(4):
        made_up = " ".join(f"{number:x}" for number in range(batch * 150_000, (batch + 1) * 150_000))
        list(coder.encode(pa.array([made_up])))
    assert len(coder.cache.known) < 400_000
    coder.fits = dict.fromkeys(range(-300_001, 0), True)
    coder.encode_words([b"word"])
    assert len(coder.fits) < 10
