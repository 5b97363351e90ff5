"""Score ad lines as they arrive with a saved hashed click model.

Hashing needs no dictionary, so values never seen in training are scored like
any other.  Every micro-batch writes to a folder named after it: a batch
replayed after a crash replaces its own rows, so no line is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rarecast.operators.categorical import hashed_points
from rarecast.operators.models import score_with_weights
from rarecast.sources.schemas import AD_LOG_LINES
from rarecast.sources.text import parse_click_lines

SCORED_SCHEMA = "line_id bigint, label int, p double"


def score_lines(lines: DataFrame, weights: DataFrame, intercept: float) -> DataFrame:
    """``line_id, label, p`` of every accepted line."""
    points = hashed_points(parse_click_lines(lines)[0])
    return score_with_weights(points, weights, intercept, fixed_width=True).select("line_id", "label", "p")


def start_click_scoring(spark: SparkSession, source: str, weights: DataFrame, intercept: float, table: str,
                        checkpoint: str, max_files_per_trigger: int = 100) -> StreamingQuery:
    """Score every file available in ``source``, then stop; malformed lines go to ``rejected`` beside ``scored``."""
    def write_batch(batch: DataFrame, number: int) -> None:
        score_lines(batch, weights, intercept).write.mode("overwrite").parquet(f"{table}/scored/batch={number}")
        parse_click_lines(batch)[1].write.mode("overwrite").parquet(f"{table}/rejected/batch={number}")

    stream = spark.readStream.schema(AD_LOG_LINES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def read_scored_clicks(spark: SparkSession, table: str) -> DataFrame:
    """All lines scored so far."""
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{table}/scored/batch=*")
