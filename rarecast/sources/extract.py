"""Tab-separated extracts of the test log for offline work.

One line per row, fields separated by tabs, no header.  ``items`` is
rendered as ``{"key":"value",...}`` in the map's own order with NULL values
printed as ``null``; a NULL map is empty text.  Other NULL fields are written
as ``\\N`` so they read back as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

NULL_MARK = "\\N"


def extract_lines(df: DataFrame) -> DataFrame:
    """Render each row as one tab-separated text line."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, MapType):
            fields.append(F.coalesce(F.to_json(c), F.lit("")))
        else:
            fields.append(F.coalesce(c.cast("string"), F.lit(NULL_MARK)))
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_extract(df: DataFrame, path: str) -> None:
    """Write the extract into one folder, replacing an earlier run of it."""
    extract_lines(df).write.mode("overwrite").text(path)


def read_extract(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an extract back as string columns (``\\N`` becomes NULL)."""
    parts = spark.read.text(path).select(F.split("value", "\t", -1).alias("_f"))
    cols = []
    for i, name in enumerate(columns):
        v = F.col("_f")[i]
        cols.append(F.when(v != F.lit(NULL_MARK), v).alias(name))
    return parts.select(*cols)
