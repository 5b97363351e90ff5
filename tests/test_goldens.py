"""Golden values on tiny hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from rarecast.functions.columns import (aligned_numbers, array_median, log_loss, md5_mod, numeric_value,
                                        parse_items)
from rarecast.operators import categorical as CAT
from rarecast.operators import metrics as MET
from rarecast.operators.profile import exploded_items
from rarecast.sources.tables import hour_window

TOY_LINES = [
    # (line_id, label, feats): the three animal rows of the one-hot example
    (0, 0, ["mouse", "black", ""]),
    (1, 1, ["cat", "tabby", "mouse"]),
    (2, 0, ["bear", "black", "salmon"]),
]


@pytest.fixture()
def toy(spark):
    return spark.createDataFrame(TOY_LINES, "line_id long, label int, feats array<string>")


def test_one_hot_dictionary_numbering(spark):
    rows = [(0, 0, ["mouse", "black"]), (1, 0, ["cat", "tabby", "mouse"]), (2, 0, ["bear", "black", "salmon"])]
    df = spark.createDataFrame(rows, "line_id long, label int, feats array<string>")
    # the first row has only two features; drop the third position by exploding only present pairs
    pairs = CAT.one_hot_dictionary(df)
    got = {(r.feature_id, r.value): r.idx for r in pairs.collect()}
    assert got == {(0, "bear"): 0, (0, "cat"): 1, (0, "mouse"): 2, (1, "black"): 3, (1, "tabby"): 4,
                   (2, "mouse"): 5, (2, "salmon"): 6}
    points = {r.line_id: list(r.indices) for r in CAT.one_hot_points(df, pairs).collect()}
    assert points == {0: [2, 3], 1: [1, 4, 5], 2: [0, 3, 6]}


def test_one_hot_skips_unseen_pairs(spark):
    train = spark.createDataFrame([(0, 0, ["a", "b"])], "line_id long, label int, feats array<string>")
    other = spark.createDataFrame([(5, 1, ["a", "z"]), (6, 0, ["q", "z"])], "line_id long, label int, feats array<string>")
    d = CAT.one_hot_dictionary(train)
    got = {r.line_id: (list(r.indices), r.num_features) for r in CAT.one_hot_points(other, d).collect()}
    assert got == {5: ([0], 2), 6: ([], 2)}


@pytest.mark.parametrize("n,expected", [
    (4, {0: {2: 1.0, 3: 1.0}, 1: {0: 2.0, 2: 1.0}, 2: {0: 1.0, 1: 1.0, 2: 1.0}}),
    (100, {0: {14: 1.0, 31: 1.0}, 1: {16: 1.0, 40: 1.0, 62: 1.0}, 2: {5: 1.0, 14: 1.0, 72: 1.0}}),
])
def test_hash_buckets(spark, n, expected):
    rows = [(0, 0, ["mouse", "black"]), (1, 0, ["cat", "tabby", "mouse"]), (2, 0, ["bear", "black", "salmon"])]
    df = spark.createDataFrame(rows, "line_id long, label int, feats array<string>")
    got = {}
    for r in CAT.hash_features(df, n).collect():
        got.setdefault(r.line_id, {})[r.bucket] = r.n_tokens
    assert got == expected


def test_hash_tokens_without_separator_count_once(spark):
    # (1, 'a1') and (11, 'a') both give the token 'a11'
    feats = [""] * 12
    feats[1] = "a1"
    feats[11] = "a"
    df = spark.createDataFrame([(0, 1, feats)], "line_id long, label int, feats array<string>")
    tokens = [r.token for r in CAT.token_buckets(df, 32768).collect()]
    assert tokens.count("a11") == 1
    row = [r for r in CAT.token_buckets(df, 32768).collect() if r.token == "a11"][0]
    assert (row.feature_id, row.value, row.n_lines) == (1, "a1", 1)


def test_md5_fold_matches_python(spark):
    import hashlib
    toks = ["mouse0", "black1", "", "é9", "x" * 70]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    got = [r[0] for r in df.select(md5_mod(F.col("t"), 32768)).collect()]
    want = [int(hashlib.md5(t.encode()).hexdigest(), 16) % 32768 for t in toks]
    assert got == want


def test_sparse_dot_products(spark):
    w = [0.4, 3.1, -1.4, -0.5]
    df = spark.createDataFrame([([1, 3], [3.0, 4.0]), ([3], [1.0]), ([], [])], "i array<int>, v array<double>")
    weight = lambda ix: F.element_at(F.array(*[F.lit(x) for x in w]), ix + 1)
    got = [r[0] for r in df.select(MET.sparse_margin(F.col("i"), F.col("v"), weight)).collect()]
    assert got[0] == pytest.approx(7.3) and got[1] == pytest.approx(-0.5) and got[2] == 0.0


@pytest.mark.parametrize("p,y,loss", [
    (0.5, 1, 0.69314718056), (0.01, 0, 0.0100503358535), (0.01, 1, 4.60517018599),
    (0.0, 1, 25.3284359402), (1.0, 1, 1.00000008275e-11), (1.0, 0, 25.3284359402),
])
def test_log_loss_goldens(spark, p, y, loss):
    got = spark.createDataFrame([(p, y)], "p double, y int").select(log_loss(F.col("p"), F.col("y"))).first()[0]
    assert got == pytest.approx(loss, rel=1e-6)


@pytest.mark.parametrize("raw,value", [
    ("1e-3", 0.001), (" 1.5 ", None), ("1", 1.0), ("1.0", 1.0), ("", None), ("1.2E", None), ("1f", None),
    ("1_0", None), ("nan", None), ("inf", None), ("1e999", None), ("0x1p3", None), (".5", 0.5), ("-2.", -2.0),
    (None, None),
])
def test_numeric_coercion(spark, raw, value):
    got = spark.createDataFrame([(raw,)], "r string").select(numeric_value(F.col("r"))).first()[0]
    assert got == value


def test_parse_items_duplicates_nulls_and_junk(spark):
    texts = ['{"a":"1","b":null,"a":"2"}', '{"a":"1"', '{}', None, '{"x.y":"3","X.y":"4"}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_items(F.col("t"))).collect()]
    assert got[0] == {"a": "2", "b": None}
    assert got[1] is None and got[2] == {} and got[3] is None
    assert got[4] == {"x.y": "3", "X.y": "4"}


def test_aligned_numbers_orders_by_code_point(spark):
    df = spark.createDataFrame([({"b": "2", "B": "x", "a": "1.5", "extra": "9"},), (None,)],
                               "items map<string,string>")
    keys = sorted(["a", "b", "B", "c"])
    got = [r[0] for r in df.select(aligned_numbers(F.col("items"), keys)).collect()]
    assert keys == ["B", "a", "b", "c"]
    assert got[0] == [None, 1.5, 2.0, None]
    assert got[1] == [None, None, None, None]


def test_array_median(spark):
    df = spark.createDataFrame([([3.0, None, 1.0, 2.0],), ([1.0, 2.0, 3.0, 10.0],), ([None],), ([],)],
                               "a array<double>")
    assert [r[0] for r in df.select(array_median(F.col("a"))).collect()] == [2.0, 2.5, None, None]


def test_median_sorts_without_a_comparison_function(spark):
    median = spark.createDataFrame([([3.0, 1.0],)], "a array<double>").select(array_median(F.col("a")))
    assert "array_sort" not in median._jdf.queryExecution().optimizedPlan().toString()


def test_measurements_are_read_once(spark):
    rows = spark.createDataFrame([({"a": "1.5", "b": "1e999", "c": "x"},)], "items map<string,string>")
    exploded = exploded_items(rows)
    assert [r["value"] for r in exploded.orderBy("item").collect()] == [1.5, None, None]
    assert exploded._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_hour_window():
    assert hour_window("2026-03-02", 6) == ("2026-03-02_00", "2026-03-08_23")
    assert hour_window("2026-01-31", 1) == ("2026-01-31_00", "2026-02-01_23")
    assert hour_window("2026-03-02", 0) == ("2026-03-02_00", "2026-03-02_23")


def test_curves_with_ties_and_one_class(spark):
    rows = [(1, 0.9, 1), (2, 0.9, 0), (3, 0.5, 1), (4, 0.1, 0)]
    df = spark.createDataFrame(rows, "line_id long, p double, label int")
    roc = sorted((r.threshold, r.tpr, r.fpr) for r in MET.roc_curve(df).collect())
    assert roc == [(0.1, 1.0, 1.0), (0.5, 1.0, 0.5), (0.9, 0.5, 0.5)]
    pr = {r.threshold: (r.precision, r.recall) for r in MET.precision_recall_curve(df).collect()}
    assert pr == {0.9: (0.5, 0.5), 0.5: (2 / 3, 1.0), None: (1.0, 0.0)}
    only_neg = spark.createDataFrame([(1, 0.3, 0)], "line_id long, p double, label int")
    r = MET.roc_curve(only_neg).first()
    assert r.tpr is None and r.fpr == 1.0


def test_classification_report_no_predicted_positives(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "label int, prediction int")
    got = {r.class_name: (r.precision, r.recall, r.f1, r.support) for r in MET.classification_report(df).collect()}
    assert got["1"] == (0.0, 0.0, 0.0, 2)
    assert got["0"][0] == pytest.approx(1 / 3) and got["0"][1] == 1.0
    assert got["weighted avg"][3] == 3


def test_margin_clamp_moves_probability_little(spark):
    from rarecast.functions.columns import clamped_probability
    got = spark.createDataFrame([(1000.0,), (-1000.0,)], "m double").select(clamped_probability(F.col("m"))).collect()
    assert abs(got[0][0] - 1.0) < 2.1e-9 and abs(got[1][0]) < 2.1e-9 and got[1][0] > 0
    assert math.isfinite(got[0][0])
