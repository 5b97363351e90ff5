import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from rarecast.llm import repeated_passages
from rarecast.llm.repeated_passages import LEAST_BYTES, remove_repeats, sort_suffixes


def expected(texts):
    """Removed runs by counting every string of every text."""
    seen = Counter(t[i:i + LEAST_BYTES] for t in texts for i in range(len(t) - LEAST_BYTES + 1))
    out = []
    for t in texts:
        hit = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - LEAST_BYTES + 1):
            if seen[t[i:i + LEAST_BYTES]] > 1:
                hit[i:i + LEAST_BYTES] = True
        kept = bytes(b for b, h in zip(t, hit) if not h)
        out.append((len(t), int(hit.sum()), int((np.diff(hit.astype(int), prepend=0) > 0).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("cell", [2000, 3])
def test_matches_counting_every_string(spark, monkeypatch, cell):
    monkeypatch.setattr(repeated_passages, "CELL_CONTEXTS", cell)
    rng = random.Random(3)

    def words(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))

    shared = [words(n) for n in (150, 198, 199, 200, 205, 260, 900)]
    texts = [words(rng.randint(0, 300)) + rng.choice(shared) + words(rng.randint(0, 300)) + rng.choice(shared) for _ in range(60)]
    texts += [texts[0], texts[0][:-1], None, "", "a" * 450, "ab" * 180, "x" * 199, "y" * 200, words(3000), "é" * 150]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, doc string").repartition(3)
    rows = {r["doc"]["doc_id"]: r for r in remove_repeats(docs).collect()}
    want = expected([(t or "").encode() for t in texts])
    for i, w in enumerate(want):
        r = rows[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) == w, i


def test_repeated_rows_and_no_rows(spark):
    text = "".join(random.Random(1).choice("abcdef") for _ in range(300))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text[:250] + "!")], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in remove_repeats(docs).collect()) == [250, 300, 300]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_suffix_order():
    rng = random.Random(2)
    part = bytes(rng.choice(b"ab") for _ in range(400))
    data = part + part[:300] + b"b" + part + bytes(8)
    starts = np.arange(len(data) - 8 - LEAST_BYTES)
    order, group = sort_suffixes(data, starts)
    strings = [data[s:s + LEAST_BYTES] for s in starts[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (group[1:] == group[:-1]).tolist()
