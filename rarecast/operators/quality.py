"""Basic checks of the test log, with a quarantine of failing rows.

Each check is independent.  Exact repeats and key conflicts are found by
grouping the rows' canonical form (maps compared by their sorted entries),
so a heavily repeated row is counted by partial aggregation, never by a
window over one hot group; the extra copies to quarantine are regenerated
from the counts.  Such rows share their key with another row, so all others,
usually most of the log, are left out before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.columns import sorted_entries
from rarecast.operators.dedup import RUN_KEY
from rarecast.session import write_run_table

VALID_RESULTS = ("PASS", "Pass", "FAIL")
REASONS = ("no_items", "bad_result", "late_load", "exact_repeat", "key_conflict")


def _canonical(runs: DataFrame) -> DataFrame:
    cols = [sorted_entries(F.col(c)).alias(c) if c == "items" else F.col(c) for c in runs.columns]
    return runs.select(*cols)


def _row_checks(runs: DataFrame) -> dict:
    late = F.col("hour") != F.replace(F.substring("test_start_time", 1, 13), F.lit(" "), F.lit("_"))
    return {
        "no_items": F.col("items").isNull() | (F.size("items") == 0),
        "bad_result": F.col("test_result").isNull() | ~F.col("test_result").isin(list(VALID_RESULTS)),
        "late_load": F.coalesce(late, F.lit(True)),
    }


def sharing_a_key(runs: DataFrame) -> DataFrame:
    """Rows whose key another row has too, and the few whose key has the same hash as another.

    Only hashes are shuffled.  Those that occur twice are written first, so Spark
    knows their size and sends them to the rows if they are few.
    """
    key = F.xxhash64(*RUN_KEY)
    shared = runs.groupBy(key.alias("_key")).agg(F.count("*").alias("_rows")).where("_rows > 1").select("_key")
    return runs.join(write_run_table(shared, "shared_run_keys"), key == F.col("_key"), "left_semi")


def _distinct_rows(runs: DataFrame) -> DataFrame:
    canon = _canonical(sharing_a_key(runs))
    return canon.groupBy(*canon.columns).agg(F.count("*").alias("_copies"))


def _conflicting_keys(distinct_rows: DataFrame) -> DataFrame:
    per_key = distinct_rows.groupBy(*RUN_KEY).agg(F.count("*").alias("_variants"))
    return per_key.where(F.col("_variants") > 1).select(*RUN_KEY)


def validate_test_runs(runs: DataFrame) -> DataFrame:
    """Rows failing each check, by reason (0 when none)."""
    checks = _row_checks(runs)
    row_counts = runs.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    distinct_rows = _distinct_rows(runs)
    repeats = distinct_rows.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("exact_repeat"))
    conflicts = distinct_rows.join(_conflicting_keys(distinct_rows), RUN_KEY, "left_semi").agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("key_conflict"))
    wide = row_counts.crossJoin(repeats).crossJoin(conflicts)
    stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in REASONS)
    return wide.selectExpr(f"stack({len(REASONS)}, {stack}) AS (reason, n_rows)")


def counts_from_quarantine(quarantine: DataFrame) -> DataFrame:
    """Rows per reason from a quarantine table (0 for reasons with no rows).

    Each quarantine row is one failing row for one reason (an exact repeat
    contributes its extra copies, a key conflict all rows of the key), so
    counting them reproduces :func:`validate_test_runs` without a second
    pass over the test log.
    """
    spark = quarantine.sparkSession
    reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    per = quarantine.groupBy("reason").agg(F.count("*").alias("n_rows"))
    return reasons.join(F.broadcast(per), "reason", "left").select(
        "reason", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def quarantine_rows(runs: DataFrame) -> DataFrame:
    """Failing rows with their reason (a row appears once per reason it fails).

    Maps are given in canonical sorted-entry form.
    """
    checks = _row_checks(runs)
    canon_cols = _canonical(runs).columns
    parts = [_canonical(runs.where(cond)).withColumn("reason", F.lit(name)) for name, cond in checks.items()]
    distinct_rows = _distinct_rows(runs)
    extra = distinct_rows.where(F.col("_copies") > 1).withColumn(
        "_copy", F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int")))).select(
        *canon_cols, F.lit("exact_repeat").alias("reason"))
    conflict = distinct_rows.join(_conflicting_keys(distinct_rows), RUN_KEY, "left_semi").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(
        *canon_cols, F.lit("key_conflict").alias("reason"))
    out = parts[0]
    for p in parts[1:] + [extra, conflict]:
        out = out.unionByName(p)
    return out
