"""Extract and validation jobs over the test log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarecast.operators import quality as Q
from rarecast.session import table_path, write_table
from rarecast.sources import extract as X
from rarecast.sources import tables as T
from rarecast.sources.schemas import TEST_RUNS


def test_log_extract(spark: SparkSession, root: str, model: str = "K41", station: str = "FCT",
                     start: str = "2026-03-02", span_days: int = 20, out: str | None = None) -> DataFrame:
    """Write one model's station runs over an hour window as tab-separated files and read them back.

    Every row in the window is written (repeats kept); rerunning replaces the folder.
    """
    runs = T.test_runs_in_window(T.read_table(spark, root, "test_runs"), model, station, start, span_days)
    path = out or table_path(spark, "test_log_extract")
    X.write_extract(runs, path)
    return X.read_extract(spark, path, [f.name for f in TEST_RUNS.fields])


def validate_test_runs(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each basic check of the test log; failing rows are written to a quarantine table."""
    runs = T.spread(T.read_table(spark, root, "test_runs"))
    quarantine = write_table(Q.quarantine_rows(runs), spark, "test_runs_quarantine")
    return Q.counts_from_quarantine(quarantine)
