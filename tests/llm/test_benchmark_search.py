import random
import re

import pytest

from rarecast.llm import benchmark_search
from rarecast.llm.benchmark_search import find_contamination


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, size=10):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        for i in range(max(1, len(v) - size + 1) if v else 0):
            window = v[i:i + size]
            for at in range(len(w) - len(window) + 1):
                if w[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item_id)
    return len(w), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("portion", [32 << 20, 2000])
def test_matches_plain_search(spark, monkeypatch, portion):
    monkeypatch.setattr(benchmark_search, "PORTION_BYTES", portion)
    rng = random.Random(5)
    vocabulary = ["a", "b", "the", "Über", "été", "42", "word", "longerword", "x1"]
    items = [(i, rng.choice((" ", ", ", "\n")).join(rng.choice(vocabulary) for _ in range(n)))
             for i, n in enumerate([1, 2, 3, 5, 9, 10, 11, 12, 20, 35] * 3)] + [(7, "a b the"), (None, "nobody lists this"), (50, None), (51, "!?")]
    texts = []
    for _ in range(80):
        parts = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        passage = words(rng.choice(items)[1])
        parts[rng.randint(0, len(parts)):0] = passage[rng.randint(0, 3):]
        texts.append(rng.choice((" ", "-", " \n ")).join(parts).upper())
    texts += [None, "", "...", "nobody lists this", "wordword", items[9][1], "x" * 70_000 + " a b the"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string").repartition(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r["doc"]["doc_id"]: r for r in find_contamination(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["n_hit"], r["items"]) == expected(text, items), text
        assert r["contaminated"] == (r["n_hit"] > 0)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [(r["n_words"], r["n_hit"]) for r in find_contamination(docs, benchmark).collect()] == [(3, 0)]
    assert find_contamination(docs.limit(0), benchmark).collect() == []
