"""Scans of the factory tables with their filters pushed into the Parquet read.

Every filter compares a bare column with a literal so Catalyst can push it
into the scan (row-group skipping, partition pruning on partitioned layouts).
Dates and hours are compared as text, which is exact for the fixed-width
``yyyy-MM-dd`` and ``yyyy-MM-dd_HH`` formats.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.sources.schemas import TABLES


# Tables whose rows carry a measurement map: per-row work on them (exploding,
# sorting, aligning ~800 entries) is CPU-heavy.
WIDE_TABLES = ("test_runs",)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it arrives in fewer partitions.

    A file with few row groups is read by few tasks; when the per-row work is
    heavy that leaves cores idle.  Inputs that already have enough partitions
    (any large table) are returned unchanged, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def hour_window(start_day: str, span_days: int) -> tuple[str, str]:
    """Inclusive load-hour bounds ``start_00`` .. ``(start + span days)_23``.

    A span of 0 covers one day, a span of 1 two days.
    """
    start = _dt.date.fromisoformat(start_day)
    end = start + _dt.timedelta(days=span_days)
    return f"{start.isoformat()}_00", f"{end.isoformat()}_23"


def test_runs_in_window(runs: DataFrame, model: str | None, station: str,
                        start_day: str | None = None, span_days: int | None = None) -> DataFrame:
    """Runs of one station (and model, and load-hour window when given).

    The filter is applied before any spreading so it still reaches the scan.
    """
    cond = F.col("station") == F.lit(station)
    if model is not None:
        cond = cond & (F.col("model") == F.lit(model))
    if start_day is not None:
        lo, hi = hour_window(start_day, span_days or 0)
        cond = cond & F.col("hour").between(F.lit(lo), F.lit(hi))
    return spread(runs.where(cond))


def scan_test_log(spark: SparkSession, root: str, model: str, station: str,
                  start_day: str, span_days: int) -> DataFrame:
    """One model's runs at one station over an inclusive hour window, without repeated runs."""
    from rarecast.operators.dedup import dedup_test_runs

    runs = test_runs_in_window(read_table(spark, root, "test_runs"), model, station, start_day, span_days)
    return dedup_test_runs(runs)


def assembly_in_range(scans: DataFrame, model: str | None, start_day: str | None,
                      as_of: str | None) -> DataFrame:
    cond = F.lit(True)
    if model is not None:
        cond = cond & (F.col("model") == F.lit(model))
    if start_day is not None:
        cond = cond & (F.col("day") >= F.lit(start_day))
    if as_of is not None:
        cond = cond & (F.col("day") <= F.lit(as_of))
    return scans.where(cond)


def scan_assembly_stage(spark: SparkSession, root: str, model: str, start_day: str,
                        as_of: str | None = None) -> DataFrame:
    """Distinct assembly sightings of one model from ``start_day`` to ``as_of`` (default today)."""
    as_of = as_of or _dt.date.today().isoformat()
    scans = assembly_in_range(read_table(spark, root, "assembly_scans"), model, start_day, as_of)
    return scans.distinct()


def scan_station_history(spark: SparkSession, root: str, model: str, first_day: str,
                         last_day: str) -> DataFrame:
    """Station visits of one model over an inclusive day range, repeats kept."""
    visits = read_table(spark, root, "station_visits")
    return visits.where((F.col("model") == F.lit(model)) & F.col("day").between(F.lit(first_day), F.lit(last_day)))


def scan_repairs(spark: SparkSession, root: str, first_day: str, last_day: str) -> DataFrame:
    """Repair tickets of any model loaded (column ``day``) over an inclusive range."""
    repairs = read_table(spark, root, "repair_records")
    return repairs.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
