import math
import random
from collections import Counter

import pytest

from rarecast.llm.language_score import BACKOFF, score_documents


def expected(texts, order):
    """Scores from counts of all other documents, one word at a time."""
    words = [(t or "").lower().split() for t in texts]
    own = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total = sum(own, Counter())
    n_all = sum(map(len, words))
    out = []
    for w, counts in zip(words, own):
        score = 0.0
        for i in range(len(w)):
            factor, size = 1.0, min(order, i + 1)
            while True:
                gram = tuple(w[i - size + 1:i + 1])
                n = total[gram] - counts[gram]
                if size == 1:
                    score += math.log10(factor * max(n, 1) / max(n_all - len(w), 1))
                    break
                if n:
                    score += math.log10(factor * n / (total[gram[:-1]] - counts[gram[:-1]]))
                    break
                factor, size = factor * BACKOFF, size - 1
        out.append(score / len(w) if w else None)
    return out


@pytest.mark.parametrize("order,chunk", [(3, 1 << 20), (3, 50), (2, 200), (1, 200)])
def test_matches_counting_by_hand(spark, order, chunk):
    rng = random.Random(order)
    texts = [" ".join(rng.choice("the The a of cat dog sat é".split()) + rng.choice(["", "x", "yz"]) for _ in range(rng.randint(1, 30))) for _ in range(40)]
    texts += [texts[0], None, "", " \n ", "single", "word " * 500]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int").repartition(2)
    rows = {r["doc_id"]: r for r in score_documents(docs, order=order, chunk_bytes=chunk).collect()}
    assert len(rows) == len(texts)
    for i, want in enumerate(expected(texts, order)):
        assert rows[i]["n_words"] == len((texts[i] or "").split())
        assert rows[i]["score"] == (None if want is None else pytest.approx(want, abs=1e-9)), i


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id string, text string")
    assert [r["n_words"] for r in score_documents(docs).collect()] == [2, 2]
    assert score_documents(docs.limit(0)).collect() == []
