"""Imputers and scalers on the cohort feature arrays against NumPy column statistics."""

import numpy as np
import pytest

from rarecast.operators import prepare as P
from rarecast.plans import features


@pytest.fixture(scope="module")
def arrays(spark, small_root):
    rows = features.clean_features(spark, small_root).orderBy("serial_number", "fct_test_time").collect()
    return rows, np.array([[np.nan if v is None else v for v in r.features] for r in rows], dtype=float)


def _close(a, b):
    return np.allclose(np.nan_to_num(a, nan=1e300), np.nan_to_num(b, nan=1e300), rtol=1e-9, atol=1e-12)


def test_column_median_and_min(spark, arrays):
    rows, x = arrays
    df = spark.createDataFrame([(r.serial_number, r.fct_test_time, list(r.features)) for r in rows],
                               "serial_number string, fct_test_time string, features array<double>")
    for strategy, stat in (("median", np.nanmedian), ("min", np.nanmin)):
        model = P.ColumnImputer(strategy).fit(df)
        with np.errstate(all="ignore"):
            import warnings
            with warnings.catch_warnings():
                warnings.simplefilter("ignore", RuntimeWarning)
                fill = stat(x, axis=0)
        got = np.array([[np.nan if v is None else v for v in r.features]
                        for r in model.transform(df).orderBy("serial_number", "fct_test_time").collect()])
        want = np.where(np.isnan(x), fill, x)
        assert _close(got, want)


def test_robust_scale_matches_interpolated_quartiles(spark, arrays):
    rows, x = arrays
    df = spark.createDataFrame([(r.serial_number, r.fct_test_time, list(r.features)) for r in rows],
                               "serial_number string, fct_test_time string, features array<double>")
    imputed = P.RowMedianImputer().transform(df)
    got_imp = np.array([[np.nan if v is None else v for v in r.features]
                        for r in imputed.orderBy("serial_number", "fct_test_time").collect()])
    row_med = np.array([np.median(r[~np.isnan(r)]) if (~np.isnan(r)).any() else np.nan for r in x])
    assert _close(got_imp, np.where(np.isnan(x), row_med[:, None], x))
    model = P.RobustScaler().fit(imputed)
    q1, med, q3 = (np.nanpercentile(got_imp, q, axis=0) for q in (25, 50, 75))
    iqr = q3 - q1
    want = np.where(iqr == 0, got_imp - med, (got_imp - med) / np.where(iqr == 0, 1, iqr))
    got = np.array([[np.nan if v is None else v for v in r.features]
                    for r in model.transform(imputed).orderBy("serial_number", "fct_test_time").collect()])
    assert _close(got, want)


def test_standard_and_min_max(spark, arrays):
    rows, x = arrays
    df = spark.createDataFrame([(r.serial_number, r.fct_test_time, list(r.features)) for r in rows],
                               "serial_number string, fct_test_time string, features array<double>")
    st = np.array([[np.nan if v is None else v for v in r.features]
                   for r in P.StandardScaler().fit(df).transform(df).orderBy("serial_number", "fct_test_time").collect()])
    mean, sd = np.nanmean(x, axis=0), np.nanstd(x, axis=0)
    want = np.where(np.isnan(x), np.nan, np.where(sd == 0, 0.0, (x - mean) / np.where(sd == 0, 1, sd)))
    assert np.allclose(np.nan_to_num(st, nan=1e300), np.nan_to_num(want, nan=1e300), rtol=1e-7, atol=1e-9)
    mm = np.array([[np.nan if v is None else v for v in r.features]
                   for r in P.MinMaxScaler().fit(df).transform(df).orderBy("serial_number", "fct_test_time").collect()])
    lo, hi = np.nanmin(x, axis=0), np.nanmax(x, axis=0)
    want = np.where(np.isnan(x), np.nan, np.where(hi == lo, 0.0, (x - lo) / np.where(hi == lo, 1, hi - lo)))
    assert _close(mm, want)
    assert np.nanmin(mm) >= 0.0 and np.nanmax(mm) <= 1.0
