"""Session-side helpers: the shared work folder and written tables.

Jobs that must persist a result (a labelled matrix, a fitted key list, a
model) write it under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a table
written there survives the loss of any executor and cuts long lineages.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_TABLE_ROOT = "rarecast_tables"


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder named by ``spark.checkpoint.dir``.

    When the session has none (a local test session), a fresh private folder
    is created and registered as the checkpoint folder.  On a cluster an unset
    folder is an error: a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="rarecast-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def table_path(spark: SparkSession, name: str) -> str:
    """Location of the named output table inside the shared work folder.

    Tables live under the application id, so concurrent applications sharing
    one checkpoint folder never overwrite each other.
    """
    app = spark.sparkContext.applicationId
    return f"{work_dir(spark)}/{_TABLE_ROOT}/{app}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` that no other call gets, so results still in use are never replaced."""
    return table_path(spark, f"{name}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None,
                read_back: bool = True) -> DataFrame | None:
    """Write ``df`` as a Parquet table to a fresh folder and read it back.

    Reading the written files back gives later steps a short lineage: a lost
    executor costs a re-read, not a re-run of the joins that built the table.
    """
    path = fresh_path(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # read with the written schema: no inference pass, and an empty
    # (partitioned) table still reads back as zero rows
    return spark.read.schema(df.schema).parquet(path) if read_back else None


def write_run_table(df: DataFrame, name: str) -> DataFrame:
    """:func:`write_table` in the session of ``df``."""
    return write_table(df, df.sparkSession, name)


_saved: dict[tuple[str, str, str], object] = {}


def remember(spark: SparkSession, name: str, root: str, value: object) -> None:
    """Note where the latest model ``name`` of a data folder is saved, for later calls of this application."""
    _saved[spark.sparkContext.applicationId, name, root] = value


def recall(spark: SparkSession, name: str, root: str) -> object | None:
    """What :func:`remember` noted for this data folder, else None."""
    return _saved.get((spark.sparkContext.applicationId, name, root))


@contextmanager
def case_sensitive(spark: SparkSession):
    """Resolve and write column names case-sensitively inside the block.

    Measurement names may differ only by case; wide tables with one column per
    measurement need this to be written at all.
    """
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
