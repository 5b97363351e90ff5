"""First-pass cohort jobs over the FCT extract, station visits and repair tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.columns import parse_items
from rarecast.operators import cohorts as C
from rarecast.operators.profile import item_keys, widen_items
from rarecast.session import case_sensitive, fresh_path, write_table
from rarecast.sources import tables as T
from rarecast.sources.text import parse_fct_extract, set_aside_count


def _inputs(spark: SparkSession, root: str):
    return (T.read_table(spark, root, "fct_extract_lines"), T.read_table(spark, root, "station_visits"),
            T.read_table(spark, root, "repair_records"))


def _write_set_aside(set_aside: DataFrame, spark: SparkSession) -> None:
    """Write the short lines and their count beside the results."""
    written = write_table(set_aside, spark, "fct_extract_set_aside")
    write_table(set_aside_count(written), spark, "fct_extract_set_aside_count", read_back=False)


def build_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Write the cohorts in one job and return both.

    The table is partitioned by ``return_label``: ``return_label=1`` holds the
    returned cohort and ``return_label=0`` the clean one, each a folder of its own.
    """
    lines, visits, repairs = _inputs(spark, root)
    _write_set_aside(parse_fct_extract(lines)[1], spark)
    cohort = C.first_pass_cohorts(lines, visits, repairs)
    written = write_table(cohort, spark, "first_pass_cohorts", partition_by=["return_label"])
    return written.select(*C.COHORT_COLUMNS).withColumn("return_label", F.col("return_label").cast("int"))


def first_pass_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Returned and clean cohorts of boards that passed FCT first time and cleared the gate."""
    return build_cohorts(spark, root)


def cohort_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after each stage of the first-pass cohort job."""
    return C.cohort_stage_counts(*_inputs(spark, root))


def cohort_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Cohort rows as comma-separated lines in code-point key order, then the label.

    Also writes the widened rows as CSV files with one header line of key names.
    """
    cohort = build_cohorts(spark, root)
    keys = item_keys(cohort)
    wide = widen_items(cohort, keys, keep_after=["return_label"])
    with case_sensitive(spark):
        (wide.write.mode("overwrite").option("header", True).option("quote", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("escape", '"')
         .option("emptyValue", "").option("nullValue", "").csv(fresh_path(spark, "cohort_csv")))
    return C.csv_lines(cohort, keys)


def parse_fct_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tab-separated extract lines as named columns; short lines are set aside with a count."""
    lines = T.read_table(spark, root, "fct_extract_lines")
    parsed, set_aside = parse_fct_extract(lines)
    _write_set_aside(set_aside, spark)
    return parsed


def item_count_audit(spark: SparkSession, root: str, complete: int = C.COMPLETE_ITEMS) -> DataFrame:
    """Distribution of distinct measurement keys per extract line (NULL when unparseable)."""
    parsed, _ = parse_fct_extract(T.read_table(spark, root, "fct_extract_lines"))
    n = F.size(parse_items(F.col("items")))
    counted = parsed.select(F.when(n >= 0, n).cast("int").alias("n_items"))
    out = counted.groupBy("n_items").agg(F.count("*").alias("n_rows"))
    return out.withColumn("short_of_799", F.when(F.col("n_items") < complete, 1)
                          .when(F.col("n_items").isNotNull(), 0).cast("int"))


def triage_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Customer-return tickets sorted into no-trouble-found and replaced parts by subsystem."""
    return C.triage_repairs(T.read_table(spark, root, "repair_records"))


def repairs_in_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Repair tickets of boards that belong to the first-pass cohorts."""
    cohort = build_cohorts(spark, root)
    return C.repairs_in_cohort(T.read_table(spark, root, "repair_records"), cohort)


def return_details(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort row with each repair ticket of its board."""
    cohort = build_cohorts(spark, root)
    return C.return_details(cohort, T.read_table(spark, root, "repair_records"))
