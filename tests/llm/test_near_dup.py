import random

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from rarecast.llm import near_dup
from rarecast.llm.near_dup import estimate, minima, near_duplicate_groups, pack


def shingles(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()


def expected(rows):
    """Smallest id reachable over links found by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return {doc_id: (len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)}


@pytest.mark.parametrize("block", [2000, 10])
def test_matches_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dup, "BLOCK", block)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 14)):  # copies that drift apart, linked in chains
            base = list(base)
            for _ in range(rng.choice((0, 1, 1, 2))):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append(" ".join(base))
    texts += [texts[3].upper(), None, "", " \n", "a b", "A  b", "a b c", "a", "x " * 3000]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, key string").repartition(3)
    got = {r["doc"]["doc_id"]: (r["n_shingles"] or 0, r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert got == expected(rows)


def test_estimate_is_near_the_true_similarity():
    rng = np.random.default_rng(8)
    for share in (0.0, 0.5, 0.8, 1.0):
        values = rng.integers(0, 2 ** 64, 3000, dtype=np.uint64)
        cut = int(1000 * share)
        a, b = values[:1000], np.concatenate((values[:cut], values[2000:3000 - cut]))
        got = estimate(pack(minima(a)), pack(minima(b)))
        assert abs(got - cut / (2000 - cut)) < 0.15


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (3, "else")], "doc_id long, text string")
    rows = near_duplicate_groups(docs).collect()
    assert sorted((r["component_id"], r["kept"], r["first_rows"]) for r in rows) == [(2, False, 1), (2, True, 2), (2, True, 2), (3, True, 1)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_one_row_of_every_group_stays_with_null_and_shared_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    near = texts[4] + " more"
    rows = [(None, texts[0])] * 2 + [(None, texts[1])] * 2 + [(7, texts[2])] * 2 + [(7, texts[3])] * 2
    rows += [(None, texts[4]), (None, near), (8, texts[5]), (9, texts[5].upper()), (None, ""), (None, ""), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(spark, docs, "").collect()]
    one_of_two = [row for row in kept if row[1] in (texts[4], near)]
    assert len(one_of_two) == 1
    rest = [row for row in kept if row not in one_of_two]
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[5]), (None, ""), (None, ""), (3, None)]
    assert sorted(rest, key=str) == sorted(expected, key=str)


def test_scattered_changes_join_on_four_words_but_stay_in_the_corpus(spark):
    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i % 40 == 20 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["component_id"] for r in near_duplicate_groups(docs).collect()] == [1, 1]
    assert drop_near_duplicates(spark, docs, "").count() == 2
