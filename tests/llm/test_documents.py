"""Corpus operators on small tables that are made up for the test, with odd rows among them."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm.common import in_fold
from martkit.llm.decontamination import edit_distances, find_benchmark_items, remove_contaminated
from martkit.llm.language_model import WEIGHTS, BlockTokens, packed, score_texts
from martkit.llm.line_quality import score_quality
from martkit.llm.near_duplicates import drop_near_duplicates, near_duplicates
from martkit.llm.quality_rules import judge_quality, remove_frequent_lines
from martkit.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double, block long, component string"


def table(spark, texts):
    """Documents from (doc_id, text), with further columns that share names with results."""
    return spark.createDataFrame([(i, t, None, "s", 0.5, 1, "c") for i, t in texts], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "omega", "sigma"]) + str(rng.randrange(60)) for _ in range(n))


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [(0, None), (1, " \n"), (2, "one two"), (3, "ONE  two"), (None, "one two"), (4, "long " * 30_000)]
    for group in range(12):
        words = sentence(rng, 120).split()
        for copy in range(rng.choice([1, 2, 9])):
            changed = [rng.choice("xyz") if rng.random() < 0.012 * (copy % 5) else w for w in words]
            texts.append((100 * (group + 1) + copy, " ".join(changed)))
    sets = {i: shingle_set((t or "").lower()) for i, t in texts if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    documents = table(spark, texts)
    rows = near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {i: (len(sets[i]), label[i]) for i in sets}
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == 1 + sum(label[i] == i for i in sets)
    assert near_duplicates(documents.limit(0)).count() == 0


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    """Parts of five texts: copies of one text, and texts that only reach the group through each other."""
    monkeypatch.setattr("martkit.llm.near_duplicates.PART_TEXTS", 5)
    rng = random.Random(12)
    base = sentence(rng, 200).split()
    copies = [(i, " ".join(w if rng.random() > 0.002 else "x" for w in base)) for i in range(100, 140)]
    chain = [(10 - i, " ".join([f"n{i}" for i in range(12 * i)] + base[12 * i :])) for i in range(8)]
    rows = copies + chain + [(i, sentence(rng, 100)) for i in range(200, 210)]
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}
    for _ in range(9):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {r.doc_id: r.component_id for r in near_duplicates(table(spark, rows)).collect()} == label
    assert label[139] == 3


def test_texts_under_one_id_are_judged_on_their_own(spark):
    rng = random.Random(13)
    first, second = sentence(rng, 80), sentence(rng, 80)
    rows = [(50, first), (50, second), (51, f"{first} x"), (52, f"{second} y"), (7, f"{second} z")]
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(table(spark, rows)).collect())
    assert found == [(7, 7), (50, 7), (50, 50), (51, 50), (52, 7)]


def test_one_row_is_left_of_repeated_rows(spark):
    text = sentence(random.Random(9), 40)
    documents = table(spark, [(1, text), (1, text), (1, text), (2, text), (3, "other words"), (3, "other words"), (4, None), (None, "x"), (None, "x")])
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(documents).collect()) == [0, 0, 1, 3, 4]


def test_benchmark_items_are_found_with_few_edits(spark):
    rng = random.Random(4)
    item = sentence(rng, 30)
    edited = item.replace("alpha", "alpla", 2).upper().replace(" ", ",  ", 5)
    texts = [(1, f"{sentence(rng, 50)} {item} end"), (2, f"x {edited}"), (3, sentence(rng, 90)), (4, None), (5, ""), (1, item)]
    documents = table(spark, texts)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    found = sorted(tuple(r) for r in find_benchmark_items(documents, benchmark).collect())
    assert found == [(1, 7, 0), (2, 7, 2)]
    assert sorted(r.doc_id for r in remove_contaminated(documents, benchmark).collect()) == [3, 4, 5]
    assert find_benchmark_items(documents, benchmark.limit(0)).count() == 0
    assert [*edit_distances("abcd", "abxcd")] == [3, 2, 2, 2, 1]


def test_benchmark_items_equal_a_plain_search(spark):
    rng = random.Random(14)
    words = lambda n: " ".join("".join(rng.choice("ab") for _ in range(rng.randrange(1, 5))) for _ in range(n))
    items = [(i, words(rng.choice([2, 12, 25]))) for i in range(40)] + [(90, "the cat"), (91, "is it")]
    texts = [(100, "bathe cattle; this item"), (101, "The cat!")]
    for i in range(60):
        item = list(rng.choice(items)[1])
        for _ in range(rng.randrange(5)):
            item[rng.randrange(len(item))] = rng.choice(["", "a", "b", " ", "ab"])
        texts.append((i, words(rng.randrange(4)) + rng.choice([" ", ""]) + "".join(item) + rng.choice([" ", ""]) + words(rng.randrange(4))))

    def least(item, text):
        """The least distance to any run of whole words, by one table for each first word."""
        best = len(item)
        for start in (i for i in range(len(text)) if text[i - 1 : i] in ("", " ")):
            row = [*range(len(item) + 1)]
            for end in range(start, len(text)):
                before, row = row, [row[0] + 1]
                for i, letter in enumerate(item):
                    row.append(min(before[i + 1] + 1, row[i] + 1, before[i] + (letter != text[end])))
                if text[end + 1 : end + 2] in ("", " "):
                    best = min(best, row[-1])
        return best

    plain = lambda text: " ".join(re.findall("[a-z]+", text.lower()))
    expected = {(d, i, n) for d, t in texts for i, item in items if (n := least(plain(item), plain(t))) <= int(len(plain(item)) * 0.05)}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in find_benchmark_items(table(spark, texts), benchmark, block_chars=200).collect()} == expected
    assert {(101, 90, 0)} == {pair for pair in expected if pair[1] >= 90 and pair[0] >= 100}
    assert len({n for *_, n in expected}) > 1
    assert find_benchmark_items(table(spark, texts).limit(0), benchmark).count() == 0


def brute_force_scores(words, training, order):
    """log10 probabilities of token lists, by plain counts of every n-gram; short ones begin with the text."""
    grams = lambda text, n: [tuple(["", *text][max(0, i + 2 - n) : i + 2]) for i in range(len(text))]
    counts = [Counter(g for i in training for g in grams(words[i], n)) for n in range(1, order + 1)]
    total, weights = sum(counts[0].values()), []
    for shorter, longer in zip(counts, counts[1:], strict=False):
        expected = [sum(c * w / (c + w) for c in shorter.values()) for w in WEIGHTS]
        weights.append(2 ** np.interp(sum(c == 1 for c in longer.values()), expected, np.log2(WEIGHTS)))
    scores = {}
    for i, text in words.items():
        scores[i] = 0
        longer = [grams(text, n) for n in range(2, order + 1)]
        for place, word in enumerate(text):
            p = (counts[0][(word,)] + 0.5) / (total + 0.5 * (len(counts[0]) + 1))
            for n, weight in enumerate(weights):
                gram = longer[n][place]
                p = (counts[n + 1][gram] + weight * p) / (counts[len(gram) - 2][gram[:-1]] + weight)
            scores[i] += math.log10(p)
    return scores


def test_language_model_equals_brute_force(spark):
    rng = random.Random(5)
    phrases = [" ".join(rng.choice("abcdefgh") for _ in range(9)) for _ in range(20)]  # one word doesn't tell the next, two do
    texts = [(i, " ".join(rng.choice(phrases) for _ in range(rng.randrange(1, 12)))) for i in range(120)]
    texts += [(200, None), (201, ""), (202, "Only \u00c9 here"), (203, "long " * 20_000), (204, texts[0][1]), (204, texts[0][1])]
    rows = score_texts(table(spark, texts), in_fold(F.col("doc_id"), 5, 1)).collect()
    words = {n: [*(t or "").replace("O", "o").split(), ""] for n, (_, t) in enumerate(texts)}
    held_out = {r.doc_id for r in rows if r.held_out}
    training = [n for n, (i, _) in enumerate(texts) if i not in held_out]
    assert 0 < len(held_out) < len(texts) == len(rows)
    expected = {order: brute_force_scores(words, training, order) for order in (1, 2, 3)}
    found = {r.doc_id: r for r in rows}
    known = {w for n in training for w in words[n]}
    for n, (i, _) in enumerate(texts):
        assert found[i].base_score == pytest.approx(expected[1][n])
        assert found[i].score == pytest.approx(expected[3][n])
        assert (found[i].n_tokens, found[i].n_known) == (len(words[n]), sum(w in known for w in words[n]))
        assert found[i].train_tokens == sum(len(words[n]) for n in training)
    unseen = [n for n, (i, _) in enumerate(texts) if i in held_out and i < 200]
    likelihood = [sum(expected[order][n] for n in unseen) for order in (1, 2, 3)]
    assert likelihood == sorted(likelihood)
    assert score_texts(table(spark, texts).limit(0), F.lit(False)).count() == 0
    assert {r.n_known for r in score_texts(table(spark, texts), F.lit(True)).collect()} == {0}


def test_quality_rules(spark):
    rng = random.Random(6)
    notice = "\n".join(sentence(rng, 20) for _ in range(5))
    texts = [(i, f"{notice}\n{sentence(rng, 5)}") for i in range(60)]
    texts += [(100, f"{notice}\n{sentence(rng, 200)}"), (101, None), (102, "a b c a b c # |"), (103, "same line\nsame line\n\n" + sentence(rng, 60))]
    found = {r.doc_id: r for r in judge_quality(table(spark, texts)).collect()}
    assert not found[5].kept and not found[5].base_failed
    assert found[100].kept and found[103].kept and found[103].n_dup_lines == 1
    assert found[101].n_words == 0 and found[101].base_failed
    assert (found[102].n_words, found[102].word_chars, found[102].n_symbols, found[102].n_repeat_words) == (8, 8, 2, 6)


def test_frequent_lines_are_removed_with_all_their_repeats(spark):
    rng = random.Random(8)
    own = {i: sentence(rng, 60) for i in range(6)}
    texts = [(i, f"Home | About us\n{own[i]}\n\nhome |  ABOUT us\nend {i}") for i in range(5)]
    texts += [(5, "Home | About us\n" * 60 + own[5]), (6, None), (7, ""), (None, "Home | About us\nx"), (8, "no such line")]
    documents = table(spark, texts)
    cleaned = remove_frequent_lines(documents, most_documents=5)
    assert cleaned.columns == documents.columns
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert found == {i: f"{own[i]}\n\nend {i}" for i in range(5)} | {5: own[5], 6: None, 7: "", None: "x", 8: "no such line"}
    assert remove_frequent_lines(documents, most_documents=6).where("text like '%About us%'").count() == 7
    # the repeats make up most of document 5, so little is left of it
    verdicts = {r.doc_id: r for r in judge_quality(documents, most_documents=5).collect()}
    assert verdicts[0].kept and not verdicts[5].kept


def test_classifiers_learn_from_whole_texts(spark):
    rng = random.Random(7)
    rows, labels = [(900, None), (901, "")], []
    for i in range(300):
        toxic, bad = i % 5 == 0, i % 3 == 0
        lines = [sentence(rng, 12).capitalize() + "." for _ in range(6)]
        if toxic:  # made-up insults
            lines[3] += " you grumbling blockhead"
        if bad:
            lines[1:5] = [re.sub(" ", "!! ", line.upper()) for line in lines[1:5]]
        rows.append((i, "\n".join(lines)))
        labels.append((i, int(not bad), int(toxic)))
    documents, labels = table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for score, label in ((score_toxicity, "toxic"), (score_quality, "quality")):
        scored = score(documents, labels, in_fold(F.col("doc_id"), 4, 2))
        assert scored.count() == len(rows) and scored.where("score between 0 and 1").count() == len(rows)
        tested = scored.where("held_out").join(labels, "doc_id")
        assert tested.where(f"predicted = {label}").count() >= 0.95 * tested.count() > 0
        assert score(documents.limit(0), labels.limit(0), F.lit(False)).count() == 0


def test_long_ngrams_take_less_room_than_words():
    tokens = BlockTokens([" ".join(map(str, range(20_000)))], 3)
    words, pairs, triples = (len(zlib.compress(packed(np.diff(grams)))) for grams in tokens.grams)
    assert max(pairs, triples) < 0.85 * words
    assert [len(grams) for grams in tokens.grams] == [20_001] * 3


def test_training_holds_weights_only_for_known_ngrams():
    rng = random.Random(4)
    sample = [(sentence(rng, 20) + (" vile" if i % 2 else " kind"), i % 2) for i in range(40)]
    tracemalloc.start()
    model = train_toxicity(sample)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100_000_000
    low, high = model.score(["kind words", "vile words"])
    assert low < 0.5 < high
