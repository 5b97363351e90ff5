import random
from collections import Counter

import numpy as np
import pytest

from rarecast.llm.spelling import near_words, spelling_variants, trie_pairs


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    """Forms and roots by comparing every word with all others."""
    out = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit_apart(word, other)]
        form_n, form = min(near, default=(0, None))
        out[word] = (form, n, len(near), -form_n) if near and -form_n >= 2 * n else (None, n, len(near), None)

    def root(word):
        return root(out[word][0]) if out[word][0] else word

    return {word: (row[0], root(word), *row[1:]) for word, row in out.items()}


@pytest.mark.parametrize("letters, at_once", [("abç", 50), ("abcdefghijklmnopqrstuvwxyzéÉß÷", 1_000_000)])
def test_matches_comparing_all_words(spark, monkeypatch, letters, at_once):
    monkeypatch.setattr("rarecast.llm.spelling.PAIRS_AT_ONCE", at_once)
    rng = random.Random(len(letters))
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 8))) for _ in range(40)]
    for _ in range(160):
        word, i, letter = rng.choice(words), rng.randrange(5), rng.choice(letters)
        words.append(rng.choice((word[:i] + letter + word[i:], word[:i] + word[i + 1:], word[:i] + letter + word[i + 1:])))
    words += ["x" * 3000, "x" * 3001, "x" * 2999 + "y"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=100)) for _ in range(60)]
    texts += [" ".join(words[-3:])] * 3 + ["SHORT1short2Short,sh-ort", "", None]
    counts = Counter("".join(c.lower() if c.isascii() else c for c in word) for text in texts for word in (text or "").replace("1", " ").replace("2", " ").replace(",", " ").replace("-", " ").split())
    counts = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    rows = spelling_variants(docs).collect()
    assert len(rows) == len(counts)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows} == expected(counts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b 12",)], "text string")).collect() == []
    assert near_words(spark.createDataFrame([], "word string, n long")).collect() == []


def test_search_makes_a_bounded_number_of_pairs_at_once(monkeypatch):
    monkeypatch.setattr("rarecast.llm.spelling.PAIRS_AT_ONCE", 1000)
    counts = np.repeat(np.arange(600).reshape(300, 2) * 3, 10, axis=0)  # 300 sets of ten words with the same letters
    sizes = [len(a) for a, _ in trie_pairs(np.zeros(len(counts), int), counts)]
    assert sum(sizes) == 300 * 45 and max(sizes) <= 1000
