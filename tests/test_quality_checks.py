from rarecast.operators.quality import quarantine_rows, sharing_a_key


def test_only_rows_that_share_a_key_are_compared(spark):
    # made-up runs: an exact repeat, a key conflict, and rows whose key is their own
    rows = [("s1", "t1", "h", "PASS"), ("s1", "t1", "h", "PASS"), ("s2", "t1", "h", "PASS"), ("s2", "t1", "h", "FAIL"),
            (None, "t1", "h", "PASS"), (None, "t1", "h", "PASS"), *((f"u{i}", "t1", "h", "PASS") for i in range(50))]
    runs = spark.createDataFrame(rows, "serial_number string, test_start_time string, hour string, test_result string") \
        .selectExpr("*", "map('m', '1') as items")
    assert sorted(r["serial_number"] or "" for r in sharing_a_key(runs).collect()) == ["", "", "s1", "s1", "s2", "s2"]
    reasons = quarantine_rows(runs).where("reason in ('exact_repeat', 'key_conflict')").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {"exact_repeat": 2, "key_conflict": 2}
