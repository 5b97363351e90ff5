import numpy as np
import pytest

from rarecast.llm.mixing import fit_lengths, mix_sources


def targets(sizes, weights, share, most):
    """Share the budget by weight; hand what exceeds a limit to the others until nothing does."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > most * sizes[s] + 1e-9}
        if not full:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        free -= full
    return out


def test_fits_exact_sums():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = np.unique(rng.integers(1, 3000, 40))
        counts = rng.integers(1, 50, len(lengths))
        counts[0], lengths[0] = 60, 1
        budget = int(rng.integers(0, (lengths * counts).sum()))
        taken = fit_lengths(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and (lengths * taken).sum() == budget
    assert fit_lengths(np.array([10]), np.array([3]), 19).tolist() == [1]


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, f"s{rng.integers(0, 6)}" if i % 9 else None, " ".join("w" * int(rng.integers(1, 40)))) for i in range(700)]
    rows += [(1000 + i, "hot", "a b c d e") for i in range(900)] + [(5, "é", None), (5, "é", ""), (None, "z", "one word"), (None, "z", "one word")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        source = r["doc"]["source"]
        assert r["size"] == len((r["doc"]["text"] or "").replace(" ", "").split())
        assert 0 <= r["copies"] <= 2
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["size"] * r["copies"]
        target[source] = r["target"]
    want = targets(sizes, (3, 1, 2), 1.5, 2)
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 5, source  # the hot source has texts of five words only
    again = {(r["doc"]["doc_id"], r["copies"]) for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r["doc"]["doc_id"], r["copies"]) for r in mixed}


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, source string, text string")
    assert [(r["copies"], r["target"]) for r in mix_sources(docs).collect()] == [(0, 0.0)]
    assert mix_sources(docs.limit(0)).collect() == []
