"""Removal of repeated passages against a search through all windows."""

import random
import re

from martkit.llm.repeated_passages import drop_repeated_passages, repeated_passages_job


def expected(rows, size=50):
    words = [re.findall("[^\x20\x09-\x0d]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), found in zip(rows, words, strict=True):
        for i in range(len(found) - size + 1):
            window = tuple(found[i : i + size])
            if doc_id is not None:
                first[window] = min(first.get(window, doc_id), doc_id)
    for (doc_id, _), found in zip(rows, words, strict=True):
        covered = set()
        for i in range(len(found) - size + 1):
            if doc_id is not None and first[tuple(found[i : i + size])] < doc_id:
                covered.update(range(i, i + size))
        yield repr((doc_id, len(found), len(covered), " ".join(w for i, w in enumerate(found) if i not in covered)))


def test_equals_a_search_through_all_windows(spark):
    rng = random.Random(8)
    new = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared = [new(n) for n in (49, 50, 51, 400)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "é " * 60), (5, " é " * 60), (None, " ".join(shared[3])), (6, " ".join(new(60_000)))]
    for doc_id in range(10, 90):
        text = new(rng.randrange(80))
        for passage in rng.sample(shared, rng.randrange(3)):
            start = rng.randrange(len(passage)) if rng.random() < 0.3 else 0
            text += passage[start:] * rng.randrange(1, 3) + new(rng.randrange(60))
        rows.append((doc_id, rng.choice([" ", "\n ", "\t"]).join(text)))
    rows += [(20, rows[40][1]), rows[40], (91, rows[6][1].replace("w1 ", "W1 "))]
    table = spark.createDataFrame([(i, t, 1, 0) for i, t in rows], "doc_id long, text string, n_words int, hash long")
    found = drop_repeated_passages(table.repartition(5))
    assert sorted(repr(tuple(row)) for row in found.collect()) == sorted(expected(rows))
    assert drop_repeated_passages(table.limit(0)).collect() == []


def test_all_documents(spark, sf):
    rows = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    removed = {doc_id: n for doc_id, _, n, _ in map(eval, expected(rows))}
    assert {r.doc_id: r.n_removed for r in repeated_passages_job(spark, sf).collect()} == removed
    assert any(removed.values())
