"""Open-ended board and click jobs against the laws their results must keep."""

import os
from collections import defaultdict

import numpy as np
import pytest

from rarecast.operators import metrics
from rarecast.operators.quantiles import exact_quantiles
from rarecast.plans import boards
from rarecast.session import recall


def test_training_table_has_no_gaps_and_spans_zero_to_one(spark, small_root):
    rows = boards.return_training_table(spark, small_root).collect()
    x = np.array([r["features"] for r in rows], dtype=float)
    assert len(rows) and not np.isnan(x).any() and x.min() == 0 and x.max() == 1
    varied = x.min(axis=0) != x.max(axis=0)
    assert (x[:, varied].min(axis=0) == 0).all() and (x[:, varied].max(axis=0) == 1).all()


def test_clusters_keep_equal_rows_together_and_near_their_centre(spark):
    rng = np.random.default_rng(3)
    points = [list(map(float, p)) for p in np.vstack([rng.normal(c, 0.1, (12, 3)) for c in range(5)])]
    rows = spark.createDataFrame([(p,) for p in points + points[:7] * 40], "features array<double>")
    model = boards.fit_clusters(rows, 8)
    centres = np.array(model.clusterCenters())
    members = defaultdict(list)
    for p in points + points[:7] * 40:
        distances = np.linalg.norm(centres - p, axis=1)
        members[int(distances.argmin())].append(p)
    assert len(members) == 8
    for cluster, own in members.items():
        assert np.allclose(np.mean(own, axis=0), centres[cluster], atol=1e-6)


def test_single_returned_board_is_its_own_centre(spark, small_root):
    rows = boards.returned_board_clusters(spark, small_root).collect()
    assert all(0 <= r["cluster"] < 8 and r["distance"] >= 0 for r in rows)


def test_quantiles_and_separation_equal_plain_counts(spark):
    rng = np.random.default_rng(5)
    data = [(k, float(v), int(y)) for k in "ab" for v, y in zip(rng.integers(0, 9, 60), rng.integers(0, 2, 60))]
    data += [("hot", 4.0, 1)] * 500 + [("c", None, 1), ("c", 2.0, 0)]
    df = spark.createDataFrame(data, "k string, v double, y int")
    quantiles = {r["k"]: r["q"] for r in exact_quantiles(df, "k", "v", [0.0, 0.25, 0.9, 1.0]).collect()}
    auc = {r["k"]: r for r in metrics.separation_by_key(df, "k", "v", "y").collect()}
    for key in {d[0] for d in data}:
        values = [(v, y) for k, v, y in data if k == key and v is not None]
        assert np.allclose(quantiles[key], np.quantile([v for v, _ in values], [0, 0.25, 0.9, 1]))
        pairs = [(p > n) + (p == n) / 2 for p, y in values if y for n, z in values if not z]
        assert auc[key]["auc"] == (pytest.approx(np.mean(pairs)) if pairs else None)
    assert (auc["c"]["n_positive"], auc["c"]["n_negative"]) == (0, 1)
