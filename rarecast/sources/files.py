"""Text files as a table of lines, each with a name and number that never change.

Files are divided among tasks, and a task can't know how many lines lie before
its piece.  So lines are counted in a first pass, one row for each piece, and
numbered in a second one by their place in the piece and the lines before it.
Both passes read; nothing but the counts is shuffled.  The numbers depend on the
files alone, whatever the pieces, their order or other files in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``line_no`` (from 1) and ``line`` of all text files in a folder.

    A line ends at a line feed and nowhere else; empty lines count.  Files of
    one name in different subfolders are told apart by reading these folders
    one by one.
    """
    # a task reads a piece from its start to its end, so ids within a piece have no gaps
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    before = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file", "piece").agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        "file", "piece", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # one row for each piece of 128 MB or so: small enough to send to all tasks, so that no text is shuffled
    return lines.join(F.broadcast(pieces), ["file", "piece"]).select("file", (F.col("id") + F.col("shift")).alias("line_no"), "line")
