"""Helpers for moving whole documents: compressed text columns, row keys and batch sizes."""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.arrow_udf(T.BinaryType())
def pack(texts: pa.Array) -> pa.Array:
    """Compress every text; a null stays null."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([None if text is None else compress(text) for text in texts.cast(pa.binary()).to_pylist()], pa.binary())


def unpack(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every packed text; a null is empty."""
    expand = zstandard.ZstdDecompressor().decompress
    return [expand(packed) if packed is not None else b"" for packed in column.to_pylist()]


def row_key(*columns: Column) -> Column:
    """128-bit key of a row; nulls differ from empty values."""
    parts = [F.coalesce(F.concat(F.lit("+"), c.cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x00", *parts)))


def keep_batches_small(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers fewer documents at a time in this session: they hold several copies of a batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
