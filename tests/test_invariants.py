"""Invariants: splits, buckets, profiles, global order, preparation statistics."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecast.operators import prepare as P
from rarecast.operators import profile as PR
from rarecast.operators import sampling as S
from rarecast.operators.ordering import global_row_number, global_running_sums
from rarecast.plans import features, returns


def test_weighted_split_disjoint_complete_and_stable(spark):
    df = spark.range(20000).withColumnRenamed("id", "line_id")
    a = S.weighted_split(df, "line_id", [0.8, 0.1, 0.1], ["train", "validation", "test"])
    b = S.weighted_split(df.repartition(7).orderBy(F.rand(3)), "line_id", [0.8, 0.1, 0.1],
                         ["train", "validation", "test"])
    got_a = {r.line_id: r.split for r in a.collect()}
    got_b = {r.line_id: r.split for r in b.collect()}
    assert got_a == got_b and len(got_a) == 20000
    shares = {k: v / 20000 for k, v in __import__("collections").Counter(got_a.values()).items()}
    assert abs(shares["train"] - 0.8) < 0.015 and abs(shares["test"] - 0.1) < 0.01


def test_buckets_uniform_and_independent_of_holdout(spark):
    df = spark.range(100000).select(F.concat(F.lit("SN"), F.col("id").cast("string")).alias("serial_number"))
    b = S.assign_buckets(df)
    counts = [r[1] for r in b.groupBy("bucket").count().collect()]
    assert len(counts) == 100 and min(counts) >= 700 and max(counts) <= 1300
    split = S.holdout_split(b)
    share = split.where("split = 'test'").count() / 100000
    assert 0.29 <= share <= 0.31
    # test share within low buckets is still about 30%
    low = split.where("bucket <= 10")
    assert abs(low.where("split = 'test'").count() / low.count() - 0.3) < 0.03


def test_bernoulli_sample_keeps_repeats_together(spark):
    rows = [(f"S{i % 500}", f"t{i}", {"k": str(i % 7)}) for i in range(4000)]
    rows += rows[:1000]  # exact repeats, made up for the test
    df = spark.createDataFrame(rows, "serial_number string, test_start_time string, items map<string,string>")
    a = sorted(tuple(r[:2]) for r in S.bernoulli_sample(df, 0.1).collect())
    b = sorted(tuple(r[:2]) for r in S.bernoulli_sample(df.repartition(5), 0.1).collect())
    assert a == b
    n = 5000
    assert abs(len(a) - 0.1 * n) <= 4 * (0.1 * n) ** 0.5 + 100
    kept = set(a)
    for r in rows[:1000]:
        key = (r[0], r[1])
        assert (a.count(key) in (0, 2))
    assert kept


def test_ratio_validation():
    assert S.validate_ratio(0.29) == 29 and S.validate_ratio(0.58) == 58 and S.validate_ratio(1.0) == 100
    with pytest.raises(ValueError):
        S.validate_ratio(0.015)
    with pytest.raises(ValueError):
        S.validate_ratio(0.0)


def test_evaluation_mode_rejected(spark):
    df = spark.createDataFrame([("a", 1, 5)], "serial_number string, y int, bucket int")
    with pytest.raises(ValueError):
        S.evaluation_population(df, "test")


def test_global_row_number_matches_sort(spark):
    random.seed(1)
    rows = [(random.choice("abcde"), random.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = [(r.k, r.v, r.id, r._rn) for r in global_row_number(df, ["k", "v", "id"], n_ranges=6).collect()]
    want = [(k, v, i, n + 1) for n, (k, v, i) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda t: t[3]) == want


def test_global_running_sums_descending(spark):
    rows = [(float(i % 37), i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, x int").groupBy("s").agg(F.sum("x").alias("x"))
    got = {r.s: r.cum_x for r in global_running_sums(df, [F.desc("s")], ["x"], n_ranges=4).collect()}
    per = {}
    for s, x in rows:
        per[s] = per.get(s, 0) + x
    acc, want = 0, {}
    for s in sorted(per, reverse=True):
        acc += per[s]
        want[s] = acc
    assert got == want


def test_profile_kinds_partition_keys(spark, small_root):
    prof = features.profile_items(spark, small_root)
    keys = PR.item_keys(features.fct_runs(spark, small_root))
    kinds = {r.item: r.kind for r in prof.collect()}
    assert sorted(kinds) == keys
    assert set(kinds.values()) <= {"string", "singleton", "final"}


def test_scalers_on_edge_positions(spark):
    rows = [([1.0, 5.0, None, 2.0],), ([2.0, 5.0, None, None],), ([3.0, 5.0, None, 4.0],), ([10.0, 5.0, None, 6.0],)]
    df = spark.createDataFrame(rows, "features array<double>")
    med = P.ColumnImputer("median").fit(df)
    assert med.stats["fill"] == [2.5, 5.0, None, 4.0]
    assert med.transform(df).collect()[1][0] == [2.0, 5.0, None, 4.0]
    rob = P.RobustScaler().fit(df)
    assert rob.stats["median"][0] == 2.5 and rob.stats["iqr"][0] == pytest.approx(4.75 - 1.75)
    assert rob.stats["iqr"][1] == 0.0
    out = rob.transform(df).collect()
    assert out[0][0][1] == 0.0 and out[0][0][2] is None
    mm = P.MinMaxScaler().fit(df).transform(df).collect()
    assert mm[0][0][1] == 0.0 and mm[3][0][0] == 1.0
    st = P.StandardScaler().fit(df).transform(df).collect()
    assert st[0][0][1] == 0.0
    vals = np.array([1.0, 2.0, 3.0, 10.0])
    assert st[0][0][0] == pytest.approx((1.0 - vals.mean()) / vals.std())
    approx = P.RobustScaler(exact=False).fit(df)
    assert approx.stats["median"][0] in (2.0, 3.0)


def test_row_median_imputer(spark):
    df = spark.createDataFrame([([1.0, None, 3.0, 10.0],), ([None, None],)], "features array<double>")
    got = [r[0] for r in P.RowMedianImputer().transform(df).collect()]
    assert got == [[1.0, 3.0, 3.0, 10.0], [None, None]]


def test_balanced_weights_sum_per_class(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "y int")
    w = P.balanced_weights(df, "y").groupBy("y").agg(F.sum("weight").alias("s")).collect()
    assert {r.y: r.s for r in w} == {0: pytest.approx(2.0), 1: pytest.approx(2.0)}


def test_feature_cleaner_freezes_keys(spark):
    train = spark.createDataFrame([({"a": "1", "b": "x", "c": "2"},)], "items map<string,string>")
    model = PR.FeatureCleaner(["a", "b", "c"]).fit(train)
    assert model.keys == ["a", "c"]
    other = spark.createDataFrame([({"b": "5"},)], "items map<string,string>")
    assert model.transform(other, []).first()[0] == [None, None]


def test_return_matrix_one_row_per_board_and_ticket(spark, small_root):
    matrix, legend = returns.build_return_matrix(spark, small_root)
    per_board = matrix.groupBy("serial_number").agg(F.count("*").alias("n"), F.max("y").alias("y"))
    assert per_board.where("y = 0 AND n > 1").count() == 0
    assert matrix.where("bucket < 1 OR bucket > 100").count() == 0
    assert legend.groupBy("column_name").count().where("count > 4").count() == 0


def test_return_matrix_writes_measurements_once(spark, small_root, monkeypatch):
    written, write = [], returns.write_table

    def noted(df, *args, **kwargs):
        written.append(df.columns)
        return write(df, *args, **kwargs)

    monkeypatch.setattr(returns, "write_table", noted)
    returns.build_return_matrix(spark, small_root)
    assert sum("items" in columns for columns in written) == 1
