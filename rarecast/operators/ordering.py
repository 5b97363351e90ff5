"""Global ranks and running sums without funnelling rows into one partition.

A window with no PARTITION BY sorts every row in a single task.  Instead
rows are range-partitioned on the sort key (Spark samples the boundaries),
sorted and then numbered or summed where they lie, and shifted by the totals
of the ranges before them.  Rows are shuffled once.  The totals table has one
row per range partition, so it is tiny and safe to broadcast.  The numbered
table is checkpointed so the range assignment is fixed before totals are taken
from it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.session import work_dir

#: monotonically_increasing_id() holds the partition above these bits and the row's place below them.
_PLACE_BITS = 33


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _n_ranges(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def sorted_ranges(df: DataFrame, order: Sequence[Column | str], n: int | None = None) -> DataFrame:
    """Sort the whole table: every partition holds one range of rows in order.

    Adds ``_range``, the number of the range, and ``_place``, the row's place in it from 0.
    """
    cols = _as_columns(order)
    placed = df.repartitionByRange(_n_ranges(df, n), *cols).sortWithinPartitions(*cols).withColumn("_id", F.monotonically_increasing_id())
    return placed.select(*(F.col(f"`{c}`") for c in df.columns), F.shiftright("_id", _PLACE_BITS).alias("_range"),
                         F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1).alias("_place"))


def _offsets(local: DataFrame, size_cols: dict[str, Column]) -> DataFrame:
    totals = local.groupBy("_range").agg(*[agg.alias(name) for name, agg in size_cols.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_range", *[
        F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}") for name in size_cols])


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "_rn",
                      n_ranges: int | None = None) -> DataFrame:
    """Add ``name``: 1..n over the whole table in ``order`` (which should be a total order)."""
    work_dir(df.sparkSession)
    local = sorted_ranges(df, order, n_ranges).checkpoint()
    offsets = _offsets(local, {"n": F.count("*")})
    out = local.join(F.broadcast(offsets), "_range")
    return out.withColumn(name, (F.col("_off_n") + F.col("_place") + 1).cast("bigint")).drop("_range", "_place", "_off_n")


def summed_ranges(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str], n: int | None = None) -> DataFrame:
    """:func:`sorted_ranges` with ``_loc_<c>``, the sum of ``c`` over this row and those before it in its range."""
    ranged = sorted_ranges(df, order, n)
    kinds = {c: T.DoubleType() if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)) else T.LongType() for c in sums}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(sums, 0)
        for batch in batches:
            columns = batch.columns
            for c in sums:
                values = pc.fill_null(batch.column(c).cast(pa.float64() if kinds[c] == T.DoubleType() else pa.int64()), 0)
                running = pc.add(pc.cumulative_sum(values), totals[c])
                if len(running):
                    totals[c] = running[-1]
                columns.append(running)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *(f"_loc_{c}" for c in sums)])

    schema = T.StructType([*ranged.schema.fields, *(T.StructField(f"_loc_{c}", kinds[c]) for c in sums)])
    return ranged.mapInArrow(add_up, schema)


def global_running_sums(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str],
                        prefix: str = "cum_", n_ranges: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over this row and every row before it in ``order``; a NULL adds nothing."""
    work_dir(df.sparkSession)
    local = summed_ranges(df, order, sums, n_ranges).checkpoint()
    offsets = _offsets(local, {c: F.sum(c) for c in sums})
    out = local.join(F.broadcast(offsets), "_range")
    for c in sums:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_off_{c}") + F.col(f"_loc_{c}"))
    return out.drop("_range", "_place", *[f"_loc_{c}" for c in sums], *[f"_off_{c}" for c in sums])
