"""Histories and checks of returned boards over the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.operators.ordering import global_row_number
from rarecast.sources import tables as T

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Source, table, and the columns for serial, event_time, station, result and symptom.
EVENT_SOURCES = (
    ("test", "test_runs", "serial_number", "test_start_time", "station", "test_result", None),
    ("visit", "station_visits", "wip_no", "test_time", "station", "test_result", "symptom_code"),
    ("assembly", "assembly_scans", "mlb_sn", "day", None, None, None),
    ("repair", "repair_records", "serial_number", "add_date", "station_code", "disposition", "check_in_code"),
)


def board_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every test, visit, scan and repair of each board with a repair ticket, once and in order.

    Events are sorted over the whole cluster, so a board tested all day long
    needs no task of its own.
    """
    boards = T.read_table(spark, root, "repair_records").select("serial_number").filter("serial_number is not null").distinct()
    order = ["event_time", "source", "station", "result", "symptom"]
    events = None
    for source, table, *columns in EVENT_SOURCES:
        serial, time, station, result, symptom = (F.lit(None).cast("string") if c is None else F.col(c) for c in columns)
        some = T.read_table(spark, root, table).select(serial.alias("serial_number"), time.alias("event_time"), F.lit(source).alias("source"),
                                                       station.alias("station"), result.alias("result"), symptom.alias("symptom"))
        events = some if events is None else events.union(some)
    events = events.join(boards, "serial_number", "left_semi").distinct()
    numbered = global_row_number(events, ["serial_number", *order])
    first = numbered.groupBy("serial_number").agg(F.min("_rn").alias("first"))
    return numbered.join(first, "serial_number").select("serial_number", (F.col("_rn") - F.col("first") + 1).cast("int").alias("event_no"), *order)


BOARD_TIMELINE_SQL = """
WITH events AS (
  SELECT serial_number, test_start_time AS event_time, 'test' AS source, station, test_result AS result, NULL AS symptom FROM test_runs
  UNION SELECT wip_no, test_time, 'visit', station, test_result, symptom_code FROM station_visits
  UNION SELECT mlb_sn, day, 'assembly', NULL, NULL, NULL FROM assembly_scans
  UNION SELECT serial_number, add_date, 'repair', station_code, disposition, check_in_code FROM repair_records)
SELECT serial_number,
       CAST(row_number() OVER (PARTITION BY serial_number ORDER BY event_time NULLS FIRST, source, station NULLS FIRST,
                               result NULLS FIRST, symptom NULLS FIRST) AS INTEGER) AS event_no,
       event_time, source, station, result, symptom
FROM events WHERE serial_number IN (SELECT serial_number FROM repair_records)
"""


def _plain(serial: str) -> Column:
    """A serial without spaces around it and with A-Z in lower case."""
    return F.translate(F.trim(serial), _UPPER, _LOWER)


def repair_serial_audit(spark: SparkSession, root: str) -> DataFrame:
    """Serials of repair tickets that no assembled board has exactly, with the boards they mean.

    ``lost_label`` marks boards that count as clean because all of their tickets
    are written in another way.
    """
    tickets = T.read_table(spark, root, "repair_records").distinct().filter("serial_number is not null").groupBy("serial_number").agg(F.count("*").alias("n_tickets"))
    boards = T.read_table(spark, root, "assembly_scans").select("mlb_sn").filter("mlb_sn is not null").distinct()
    unmatched = tickets.join(boards, tickets["serial_number"] == boards["mlb_sn"], "left_anti").withColumn("plain", _plain("serial_number"))
    named = tickets.select(F.col("serial_number").alias("mlb_sn"), F.lit(0).alias("lost"))
    return (unmatched.join(boards.withColumn("plain", _plain("mlb_sn")), "plain", "left").join(named, "mlb_sn", "left")
            .select("serial_number", "mlb_sn", "n_tickets", F.when(F.col("mlb_sn").isNull(), 0).otherwise(F.coalesce("lost", F.lit(1))).alias("lost_label")))


REPAIR_SERIAL_AUDIT_SQL = f"""
WITH tickets AS (SELECT serial_number, count(*) AS n_tickets FROM (SELECT DISTINCT * FROM repair_records)
                 WHERE serial_number IS NOT NULL GROUP BY serial_number),
boards AS (SELECT DISTINCT mlb_sn, translate(trim(mlb_sn, ' '), '{_UPPER}', '{_LOWER}') AS plain FROM assembly_scans)
SELECT t.serial_number, b.mlb_sn, t.n_tickets,
       CAST(b.mlb_sn IS NOT NULL AND b.mlb_sn NOT IN (SELECT serial_number FROM tickets) AS INTEGER) AS lost_label
FROM tickets t LEFT JOIN boards b ON translate(trim(t.serial_number, ' '), '{_UPPER}', '{_LOWER}') = b.plain
WHERE t.serial_number NOT IN (SELECT mlb_sn FROM boards WHERE mlb_sn IS NOT NULL)
"""
