"""Joins to a lookup table when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are looked up apart at most; each other key holds less than a thousandth of the rows, about.
FREQUENT_KEYS = 1000
#: Keys that the sketch of frequent ones keeps track of.
TRACKED_KEYS = 16_384


def lookup_by_frequency(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of ``rows`` to ``table``, which has each key once.

    A sketch finds the frequent keys in one pass without a shuffle.  Their rows
    stay where they are and get the few table rows sent to them; all others are
    shuffled by key, where no key is large.  The result doesn't depend on which
    keys the sketch names.
    """
    key = F.xxhash64(*keys)
    sketch = rows.select(key.alias("key")).agg(F.expr(f"approx_top_k(key, {FREQUENT_KEYS}, {TRACKED_KEYS})").alias("top"))
    frequent = key.isin([item["item"] for item in sketch.first()["top"]])
    often = rows.filter(frequent).join(F.broadcast(table.filter(frequent)), keys, "left")
    return often.unionByName(rows.filter(~frequent).join(table, keys, "left"))
