"""Keyed de-duplication that stays correct and balanced under hot keys.

Rows carrying a map cannot be compared or sorted, so "keep one row per key"
is an aggregation ``min_by(row, tie_break)``.  It runs partially on the map
side, so a key holding a third of all rows is reduced to one row per input
partition before the shuffle, and it is deterministic: the same input always
keeps the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.columns import map_fingerprint

RUN_KEY = ["serial_number", "test_start_time", "hour"]


def _row_tie_break(df: DataFrame, skip: Sequence[str]) -> Column:
    parts = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        if field.dataType.typeName() == "map":
            parts.append(map_fingerprint(F.col(field.name)))
        else:
            parts.append(F.col(field.name))
    return F.xxhash64(*parts) if parts else F.lit(0)


def keep_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """One whole row per distinct ``keys``: the first by ``order``, then by a content hash."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    tie = _row_tie_break(df, keys)
    rank = F.struct(*order, tie.alias("_tie")) if order else tie
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*payload), rank).alias("_row")))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*df.columns)


def dedup_test_runs(runs: DataFrame) -> DataFrame:
    """Drop repeated test runs: one row per (serial_number, test_start_time, hour)."""
    return keep_one_per_key(runs, RUN_KEY)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows appear once (map columns are not allowed, as in SQL)."""
    return df.distinct()


def one_row_per_unit(runs: DataFrame, key: str = "serial_number", order_by: str = "test_start_time",
                     prefer: Sequence[Column] = ()) -> DataFrame:
    """One row per board: its earliest run by ``order_by``; ties go by ``prefer``, then by content."""
    return keep_one_per_key(runs, [key], [F.col(order_by), *(c.alias(f"_prefer_{i}") for i, c in enumerate(prefer))])
