"""Streaming ingest of test-log loads and day-by-day upserts of repair labels.

Both jobs read a landing folder with Structured Streaming and write through
``foreachBatch``.  The checkpoint records which files each micro-batch
consumed, so a restarted query resumes after the last committed batch; the
writes themselves are idempotent, so a batch replayed after a crash between
the write and the commit changes nothing.

* Test runs: each batch is de-duplicated on (serial_number, test_start_time,
  hour), then anti-joined against the rows already in the table for the same
  load days only (the table is partitioned by load day, so the lookup prunes
  to those partitions) and appended.  A kept row is never rewritten.
* Repair labels: boards are dealt into parts by a hash of their serial.  A load
  adds the tickets not yet seen to the labels of its boards and rewrites only
  the parts that hold these boards; of a ticket only a key is kept.  Each merge
  is recorded in a version log once its files are complete; readers use the
  latest recorded version of every part.  Merging a load twice, or loads out of
  order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rarecast.operators.dedup import RUN_KEY, keep_one_per_key

LOAD_DAY = "load_day"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# --------------------------------------------------------------------------- test runs

def append_new_runs(batch: DataFrame, table: str) -> None:
    """Append the batch's runs whose key is not yet in ``table``; one row per key."""
    spark = batch.sparkSession
    runs = keep_one_per_key(batch, RUN_KEY).withColumn(LOAD_DAY, F.substring("hour", 1, 10))
    runs = runs.persist()
    try:
        days = [r[0] for r in runs.select(LOAD_DAY).distinct().collect()]
        if not days:
            return
        if _exists(spark, table):
            seen = spark.read.schema(runs.schema).parquet(table).where(F.col(LOAD_DAY).isin(days)).select(*RUN_KEY)
            runs_new = runs.join(seen, RUN_KEY, "left_anti")
        else:
            runs_new = runs
        runs_new.write.mode("append").partitionBy(LOAD_DAY).parquet(table)
    finally:
        runs.unpersist()


def start_test_log_ingest(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                          max_files_per_trigger: int = 1) -> StreamingQuery:
    """Process every load file available in ``source`` (in micro-batches), then stop."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    stream = stream.select(*[f.name for f in schema.fields if f.name in stream.columns])
    return (stream.writeStream.foreachBatch(lambda df, _id: append_new_runs(df, table))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_ingested_runs(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop(LOAD_DAY)


# --------------------------------------------------------------------------- repair labels

CUSTOMER_RETURN = "CRB Check In"
#: Parts of the label table; a table keeps the number it was started with.
LABEL_PARTS = 64
LABEL_SCHEMA = "serial_number string, first_add_date string, last_add_date string, n_tickets bigint, crb int"


def part_versions(spark: SparkSession, table_dir: str) -> dict[int, int]:
    """The latest complete version of every part of the label table."""
    log = f"{table_dir}/_versions"
    if not _exists(spark, log):
        return {}
    latest = spark.read.schema("version int, part int").parquet(log).groupBy("part").agg(F.max("version"))
    return dict(map(tuple, latest.collect()))  # one row for each part


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], f"{schema}, version int, part int")
    return spark.read.schema(f"{schema}, version int, part int").parquet(path)


def _current_labels(spark: SparkSession, table_dir: str, versions: dict[int, int]) -> DataFrame:
    """Labels of the listed parts; only the folders of their latest versions are read."""
    labels = _read_parts(spark, f"{table_dir}/labels", LABEL_SCHEMA)
    if not versions:
        return labels.where(F.lit(False))
    latest = F.create_map(*(F.lit(n) for pair in versions.items() for n in pair))
    return labels.where(F.col("part").isin(list(versions)) & (F.element_at(latest, F.col("part")) == F.col("version")))


def _write_parts(df: DataFrame, path: str, version: int) -> None:
    df.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{path}/version={version}")


def upsert_repair_load(spark: SparkSession, table_dir: str, load: DataFrame, n_parts: int = LABEL_PARTS) -> int:
    """Merge one load of repair tickets into the label table; returns the latest version.

    Rows with a NULL serial are left out; exact repeats count once.
    """
    versions = part_versions(spark, table_dir)
    version = max(versions.values(), default=0)
    part = F.pmod(F.xxhash64("serial_number"), F.lit(n_parts)).cast("int")
    key = F.sha2(F.to_json(F.struct(*load.columns)), 256)
    incoming = load.where(F.col("serial_number").isNotNull()).select(
        "serial_number", "add_date", (F.col("namec") == CUSTOMER_RETURN).cast("int").alias("crb"),
        part.alias("part"), key.alias("ticket")).dropDuplicates(["ticket"])
    seen = _read_parts(spark, f"{table_dir}/tickets", "ticket string").where(F.col("version") <= version)
    fresh = incoming.join(seen.select("part", "ticket"), ["part", "ticket"], "left_anti").persist()
    try:
        touched = [r[0] for r in fresh.select("part").distinct().collect()]
        if not touched:
            return version
        _write_parts(fresh.select("ticket", "part"), f"{table_dir}/tickets", version + 1)
        before = _current_labels(spark, table_dir, {p: v for p, v in versions.items() if p in touched})
        added = fresh.select("serial_number", F.col("add_date").alias("first_add_date"),
                             F.col("add_date").alias("last_add_date"), F.lit(1).cast("bigint").alias("n_tickets"), "crb", "part")
        merged = before.drop("version").unionByName(added).groupBy("part", "serial_number").agg(
            F.min("first_add_date").alias("first_add_date"), F.max("last_add_date").alias("last_add_date"),
            F.sum("n_tickets").alias("n_tickets"), F.max("crb").alias("crb"))
        _write_parts(merged, f"{table_dir}/labels", version + 1)
        spark.createDataFrame([(version + 1, p) for p in touched], "version int, part int").coalesce(1) \
            .write.mode("append").parquet(f"{table_dir}/_versions")
        return version + 1
    finally:
        fresh.unpersist()


def start_repair_label_stream(spark: SparkSession, source: str, schema: StructType, table_dir: str,
                              checkpoint: str, max_files_per_trigger: int = 30) -> StreamingQuery:
    """Merge every repair load available in ``source`` into the label table, then stop."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    names = [f.name for f in schema.fields]
    return (stream.writeStream.foreachBatch(
                lambda df, _id: upsert_repair_load(df.sparkSession, table_dir, df.select(*names)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_repair_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    return _current_labels(spark, table_dir, part_versions(spark, table_dir)).drop("version", "part")
