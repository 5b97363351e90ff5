"""Exact quantiles per key without holding a key's values in memory.

Equal values are counted first, so what is sorted is one row per distinct
(key, value).  Running sums over range partitions then give every value's
ranks, and each quantile is the least value whose running count passes its rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.operators.ordering import global_running_sums


def exact_quantiles(df: DataFrame, key: str, value: str, shares: Sequence[float]) -> DataFrame:
    """``(key, q)``: the quantiles of the non-NULL values at ``shares``, interpolated linearly."""
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(value).alias("_value")) \
        .agg(F.count("*").alias("_n"))
    running = global_running_sums(counts, ["_key", "_value"], ["_n"])
    totals = running.groupBy("_key").agg(F.min(F.col("cum__n") - F.col("_n")).alias("_before"), F.sum("_n").alias("_total"))
    ranked = running.join(totals, "_key").withColumn("_reached", F.col("cum__n") - F.col("_before"))

    def at(share: float):
        rank = F.lit(float(share)) * (F.col("_total") - 1)
        below, above = (F.min(F.when(F.col("_reached") > edge, F.col("_value"))) for edge in (F.floor(rank), F.ceil(rank)))
        part = F.max(rank - F.floor(rank))
        return F.when(below == above, below).otherwise(below * (1 - part) + above * part)

    return ranked.groupBy(F.col("_key").alias(key)).agg(F.array(*(at(s) for s in shares)).alias("q"))
