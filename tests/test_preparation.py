from statistics import median

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from rarecast.operators.preparation import MeasurementPreparation
from rarecast.plans import cohorts, features

EARLIER = [{"b": "1", "a": "7", "A": "5", "same": "7", "word": "x"}, {"b": "3", "A": "6.5", "same": "7.0", "word": "1"}, {"b": "2.5", "a": "9", "A": "NA"},
           {"a": "8", "b": None}, {}, None]
LATER = [{"a": "10", "new": "4"}, {"new": "4"}, {"A": "6", "a": "1e1", "b": "0"}, None]


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def expected(row, names=("A", "a", "b")):
    def filled(items):
        values = [number((items or {}).get(name)) for name in names]
        present = [v for v in values if v is not None]
        return [v if v is not None else median(present) if present else None for v in values]

    columns = [[v for v in column if v is not None] for column in zip(*map(filled, EARLIER))]
    quartiles = [np.quantile(column, [0.25, 0.5, 0.75]) for column in columns]
    return [None if v is None else (v - mid) / ((high - low) or 1) for v, (low, mid, high) in zip(filled(row), quartiles)]


def test_saved_pipeline_prepares_later_rows(spark, tmp_path):
    earlier, later = (spark.createDataFrame([(i, items) for i, items in enumerate(rows)], "id int, items map<string,string>") for rows in (EARLIER, LATER))
    stages = [MeasurementPreparation(outputCol="numbers"), SQLTransformer(statement="SELECT id, numbers FROM __THIS__")]
    Pipeline(stages=stages).fit(earlier).save(f"{tmp_path}/model")
    got = PipelineModel.load(f"{tmp_path}/model").transform(later).orderBy("id").collect()
    for row, items in zip(got, LATER):
        assert row["numbers"] == pytest.approx(expected(items))


def test_nothing_learned_gives_empty_arrays(spark):
    rows = spark.createDataFrame([({"a": "1"},), ({"a": "1.0"},)], "items map<string,string>")
    assert [r["features"] for r in MeasurementPreparation().fit(rows).transform(rows).collect()] == [[], []]


def test_new_boards_are_the_later_cohort_rows(spark, small_root):
    prepared = features.prepare_new_boards(spark, small_root)
    later = cohorts.first_pass_cohorts(spark, small_root).filter("fct_test_time >= '2026-03-23'")
    assert prepared.drop("features").exceptAll(later.select(features.ROW_KEYS)).count() == 0
    assert prepared.count() == later.count() and prepared.selectExpr("size(features) n").distinct().count() == 1
