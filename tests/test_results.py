"""Results stay readable, and models belong to the data they were fitted on."""

import os

import pytest

from rarecast.functions.columns import numeric_value
from rarecast.operators import categorical
from rarecast.plans import clicks, features, returns
from rarecast.session import recall


def test_earlier_results_survive_later_calls(spark, small_root):
    first = returns.return_matrix(spark, small_root)
    scaled = features.standard_scale(spark, small_root)
    returns.sample_negatives(spark, small_root).count()
    features.min_max_scale(spark, small_root).count()
    assert first.count() > 0 and scaled.count() > 0


def test_number_ends_with_its_text(spark):
    rows = spark.createDataFrame([("7",), ("7\n",), ("7\r\n",), (" 7",), ("-1.5e3",)], "raw string")
    assert [r[0] for r in rows.select(numeric_value(rows["raw"])).collect()] == [7.0, None, None, None, -1500.0]


def test_strict_encoding_refuses_unknown_pairs(spark, small_root):
    accepted = clicks.accepted_lines(spark, small_root)
    dictionary = categorical.one_hot_dictionary(accepted).cache()
    strict = categorical.one_hot_points(accepted, dictionary, strict=True)
    assert strict.exceptAll(categorical.one_hot_points(accepted, dictionary)).count() == 0
    with pytest.raises(Exception, match="has no index for value"):
        categorical.one_hot_points(accepted, dictionary.filter("idx > 0"), strict=True).collect()
