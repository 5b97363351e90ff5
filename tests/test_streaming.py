"""Restartable ingest and idempotent label upserts on small built loads."""

import tempfile


from rarecast.sources.schemas import REPAIR_RECORDS, TEST_RUNS
from rarecast.streaming import ingest


def _run(serial, start, hour, items, result="PASS"):
    return (serial, result, start, "v1", "L1", "T1", "1", items, hour, "K41", "FCT")


def test_ingest_dedups_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    rows1 = [_run("A", "2026-03-02 01:00:00", "2026-03-02_01", {"k": "1"}),
             _run("A", "2026-03-02 01:00:00", "2026-03-02_01", {"k": "1"}),
             _run("B", "2026-03-02 02:00:00", "2026-03-02_02", None)]
    # a late load repeats a key with other items and adds a run loaded three days late
    rows2 = [_run("A", "2026-03-02 01:00:00", "2026-03-02_01", {"k": "2"}),
             _run("C", "2026-03-01 23:00:00", "2026-03-04_23", {"k": "3"})]
    spark.createDataFrame(rows1, TEST_RUNS).write.parquet(f"{base}/landing/load_0000")
    table, ckpt = f"{base}/table", f"{base}/ckpt"
    ingest.start_test_log_ingest(spark, f"{base}/landing/load_*", TEST_RUNS, table, ckpt).awaitTermination()
    first = {(r.serial_number, r.test_start_time): r.items for r in ingest.read_ingested_runs(spark, table).collect()}
    spark.createDataFrame(rows2, TEST_RUNS).write.parquet(f"{base}/landing/load_0001")
    ingest.start_test_log_ingest(spark, f"{base}/landing/load_*", TEST_RUNS, table, ckpt).awaitTermination()
    # replaying a batch by hand changes nothing
    ingest.append_new_runs(spark.createDataFrame(rows2, TEST_RUNS), table)
    final = ingest.read_ingested_runs(spark, table).collect()
    keys = [(r.serial_number, r.test_start_time, r.hour) for r in final]
    assert len(keys) == len(set(keys)) == 3
    got = {(r.serial_number, r.test_start_time): r.items for r in final}
    assert got[("A", "2026-03-02 01:00:00")] == first[("A", "2026-03-02 01:00:00")] == {"k": "1"}
    assert got[("B", "2026-03-02 02:00:00")] is None


def _ticket(serial, namec, add_date, day):
    return (serial, namec, "RPC-01", add_date, "E1", "RPC", "U1", "C1", "d", None, day, "NTF", None)


def test_upsert_is_idempotent_and_order_free(spark):
    loads = [
        [_ticket("A", "TFB Check In", "2026-03-02 10:00:00", "2026-03-02"),
         _ticket("A", "TFB Check In", "2026-03-02 10:00:00", "2026-03-02"),
         _ticket(None, "CRB Check In", "2026-03-02 11:00:00", "2026-03-02")],
        [_ticket("A", "CRB Check In", "2026-03-05 09:00:00", "2026-03-06"),
         _ticket("B", "CRB Check In", "2026-03-04 09:00:00", "2026-03-06"),
         _ticket("a", "CRB Check In", "2026-03-04 09:00:00", "2026-03-06")],
    ]
    frames = [spark.createDataFrame(l, REPAIR_RECORDS) for l in loads]

    def table_after(order):
        base = tempfile.mkdtemp(prefix="labels-")
        for i in order:
            ingest.upsert_repair_load(spark, base, frames[i])
        return sorted(tuple(r) for r in ingest.read_repair_labels(spark, base)
                      .select("serial_number", "first_add_date", "last_add_date", "n_tickets", "crb").collect())

    a = table_after([0, 1])
    assert a == table_after([1, 0]) == table_after([0, 1, 1, 0])
    assert a == [("A", "2026-03-02 10:00:00", "2026-03-05 09:00:00", 2, 1),
                 ("B", "2026-03-04 09:00:00", "2026-03-04 09:00:00", 1, 1),
                 ("a", "2026-03-04 09:00:00", "2026-03-04 09:00:00", 1, 1)]


def test_small_load_rewrites_only_the_parts_of_its_boards(spark):
    base = tempfile.mkdtemp(prefix="labels-")
    many = [_ticket(f"S{i}", "TFB Check In", "2026-03-02 10:00:00", "2026-03-02") for i in range(200)]
    ingest.upsert_repair_load(spark, base, spark.createDataFrame(many, REPAIR_RECORDS), n_parts=8)
    one = [_ticket("S7", "CRB Check In", "2026-03-03 10:00:00", "2026-03-03")]
    ingest.upsert_repair_load(spark, base, spark.createDataFrame(one, REPAIR_RECORDS), n_parts=8)
    versions = ingest.part_versions(spark, base)
    assert len(versions) == 8 and sorted(versions.values()) == [1] * 7 + [2]
    labels = {r.serial_number: (r.n_tickets, r.crb) for r in ingest.read_repair_labels(spark, base).collect()}
    assert len(labels) == 200 and labels["S7"] == (2, 1) and labels["S8"] == (1, 0)
