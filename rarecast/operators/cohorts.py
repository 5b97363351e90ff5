"""First-pass cohorts: boards that passed FCT first time and cleared the gate station.

A passing extract line is matched to the board's FCT first-pass visit on
serial and exact test time, and multiplied by the board's gate passes.  Visits,
gate passes and repair tickets are narrow: they are counted and joined first, to
one row for each first pass with the number of its copies and its board's repair
flag.  The wide lines are then shuffled once, by serial and time, so a board
with many tests is spread out, and the copies are made where the rows are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.columns import parse_items
from rarecast.sources.text import parse_fct_extract

GATE_STATION = "GATEKEEPER-PREBURN"
GATE_RESULTS = ("First Pass", "Retest Pass")
FCT_STATION = "FCT"
FIRST_PASS = "First Pass"
CUSTOMER_RETURN = "CRB Check In"
COMPLETE_ITEMS = 799

COHORT_COLUMNS = ["serial_number", "line", "machine", "model", "slot", "fct_test_time",
                  "test_result", "items", "return_label"]


def gate_passes(visits: DataFrame, station: str = GATE_STATION,
                results: Sequence[str] = GATE_RESULTS) -> DataFrame:
    return visits.where((F.col("station") == station) & F.col("test_result").isin(list(results)))


def first_pass_visits(visits: DataFrame, station: str = FCT_STATION, result: str = FIRST_PASS) -> DataFrame:
    return visits.where((F.col("station") == station) & (F.col("test_result") == result))


def gate_counts(visits: DataFrame, station: str = GATE_STATION) -> DataFrame:
    """Gate passes per board (partial aggregation absorbs boards with many passes)."""
    return gate_passes(visits, station).groupBy(F.col("wip_no").alias("serial_number")) \
        .agg(F.count("*").alias("_gate_n"))


def repair_flags(repairs: DataFrame) -> DataFrame:
    """One row per repaired board: ``_crb`` is 1 when any ticket is a customer return."""
    return repairs.where(F.col("serial_number").isNotNull()).groupBy("serial_number").agg(
        F.max((F.col("namec") == CUSTOMER_RETURN).cast("int")).alias("_crb"))


def first_passes(visits: DataFrame, repairs: DataFrame, gate_station: str = GATE_STATION) -> DataFrame:
    """One row for each serial and time of a first pass that cleared the gate.

    ``_copies`` counts its combinations with gate passes, ``_crb`` is the repair
    flag of :func:`repair_flags`, NULL for boards without a ticket.
    """
    passes = first_pass_visits(visits).groupBy(
        F.col("wip_no").alias("serial_number"), F.col("test_time").alias("fct_test_time")).agg(F.count("*").alias("_n"))
    cleared = passes.join(gate_counts(visits, gate_station), "serial_number")
    return cleared.join(repair_flags(repairs), "serial_number", "left").select(
        "serial_number", "fct_test_time", (F.col("_n") * F.col("_gate_n")).alias("_copies"), "_crb")


def first_pass_matches(lines: DataFrame, visits: DataFrame, repairs: DataFrame,
                       gate_station: str = GATE_STATION) -> DataFrame:
    """Passing lines with the copies and the repair flag of their first pass; lines without one are left out."""
    parsed, _ = parse_fct_extract(lines)
    passing = parsed.where(F.col("test_result") == "PASS")
    matched = passing.join(first_passes(visits, repairs, gate_station), ["serial_number", "fct_test_time"])
    return matched.withColumn("test_result", F.lit(FIRST_PASS)).withColumn("items", parse_items(F.col("items")))


def first_pass_cohorts(lines: DataFrame, visits: DataFrame, repairs: DataFrame,
                       n_items: int = COMPLETE_ITEMS, gate_station: str = GATE_STATION) -> DataFrame:
    """Returned and clean first-pass boards with complete measurement maps.

    ``return_label`` is 1 for boards with a customer-return ticket and 0 for
    boards with no ticket; boards with only other tickets belong to neither.
    """
    rows = first_pass_matches(lines, visits, repairs, gate_station)
    label = F.when(F.col("_crb") == 1, F.lit(1)).when(F.col("_crb").isNull(), F.lit(0))
    labelled = rows.withColumn("return_label", label).where(F.col("return_label").isNotNull() & (F.size("items") == n_items))
    return labelled.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*COHORT_COLUMNS)


def cohort_stage_counts(lines: DataFrame, visits: DataFrame, repairs: DataFrame,
                        n_items: int = COMPLETE_ITEMS, gate_station: str = GATE_STATION) -> DataFrame:
    """Rows after each stage of the cohort job, from four aggregations."""
    parts = lines.select(F.split("line", "\t", -1).alias("_f"))
    ok = F.size("_f") >= 12
    text = parts.agg(
        F.count("*").alias("lines"),
        F.count_if(ok).alias("parsed"),
        F.count_if(ok & (F.col("_f")[1] == "PASS")).alias("pass"),
        F.count_if(ok & (F.col("_f")[1] == "FAIL")).alias("fail"))
    gate = gate_passes(visits, gate_station).agg(F.count("*").alias("gate_pass"))
    parsed, _ = parse_fct_extract(lines)
    passing = parsed.where(F.col("test_result") == "PASS").select("serial_number")
    pass_gate = passing.join(gate_counts(visits, gate_station), "serial_number").agg(
        F.coalesce(F.sum("_gate_n"), F.lit(0)).cast("bigint").alias("pass_and_gate"))

    def copies(condition: Column):
        return F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))

    complete = F.size("items") == n_items
    tail = first_pass_matches(lines, visits, repairs, gate_station).agg(
        copies(F.lit(True)).alias("first_pass"),
        copies(complete).alias("complete"),
        copies(complete & (F.col("_crb") == 1)).alias("returned"),
        copies(complete & F.col("_crb").isNull()).alias("clean"))
    wide = text.crossJoin(gate).crossJoin(pass_gate).crossJoin(tail)
    stages = ["lines", "parsed", "pass", "fail", "gate_pass", "pass_and_gate", "first_pass",
              "complete", "returned", "clean"]
    stack = ", ".join(f"'{s}', CAST(`{s}` AS BIGINT)" for s in stages)
    return wide.selectExpr(f"stack({len(stages)}, {stack}) AS (stage, n_rows)")


def csv_field(value):
    """Quote a CSV field holding a comma, a double quote or a line break (quotes doubled)."""
    v = F.coalesce(value, F.lit(""))
    needs = v.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)


def csv_lines(cohort: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``csv_line``: the raw value of each key in order (empty when absent), then the label."""
    from rarecast.functions.columns import aligned_values
    vals = aligned_values(F.col("items"), list(keys))
    fields = F.concat(vals, F.array(F.col("return_label").cast("string")))
    line = F.array_join(F.transform(fields, csv_field), ",")
    return cohort.select("serial_number", "return_label", line.alias("csv_line"))


def triage_repairs(repairs: DataFrame) -> DataFrame:
    """Customer-return tickets sorted into NTF, replaced AP / RF parts, and the rest."""
    crb = repairs.where(F.col("namec") == CUSTOMER_RETURN)
    disp, sub = F.col("disposition"), F.col("subsystem")
    triage = (F.when(disp == "NTF", F.lit("NTF"))
              .when((disp == "Replaced") & sub.isin("AP", "RF"), sub)
              .when(disp == "Replaced", F.lit("replaced_other"))
              .otherwise(F.lit("unknown")))
    return crb.select("serial_number", "add_date", "check_in_code", "fail_location", "disposition",
                      "subsystem", triage.alias("triage"))


def repairs_in_cohort(repairs: DataFrame, cohort: DataFrame) -> DataFrame:
    """Repair tickets of cohort boards, each ticket once (semi join, never multiplied)."""
    serials = cohort.select("serial_number")
    return repairs.join(serials, "serial_number", "left_semi").select(
        "serial_number", "namec", "add_date", "check_in_code", "fail_location", "disposition", "subsystem", "day")


def return_details(cohort: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every (cohort row, repair ticket) pair of the same board."""
    tickets = repairs.select("serial_number", "namec", "add_date", "check_in_code", "fail_location",
                             "disposition", "subsystem")
    return cohort.select("serial_number", "fct_test_time", "return_label").join(tickets, "serial_number")
