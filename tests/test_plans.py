"""Physical plans: filters reach the scan, no unpartitioned window over row-level data."""

from rarecast.plans import clicks, returns


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_filters_are_pushed(spark, small_root):
    plan = _plan(returns.scan_station_history(spark, small_root))
    assert "PushedFilters" in plan and "EqualTo(model,K41)" in plan


def test_matrix_scan_prunes_columns_and_pushes_window(spark, small_root):
    from rarecast.operators import matrix as M
    from rarecast.sources import tables as T
    runs = T.test_runs_in_window(T.read_table(spark, small_root, "test_runs"), "K41", "FCT", "2026-03-02", 118)
    units = M.unit_features(runs, T.read_table(spark, small_root, "assembly_scans"))
    plan = _plan(units)
    assert "GreaterThanOrEqual(hour,2026-03-02_00)" in plan
    assert "EqualTo(station,FCT)" in plan
    # only the columns the board rows need are read
    assert "model:string" not in plan.split("ReadSchema: struct<serial_number")[1].split(">")[0]


def test_rank_has_no_single_partition_sort_of_rows(spark, small_root):
    plan = _plan(clicks.rank_by_score(spark, small_root))
    # row-level numbering ran per range (before the checkpoint); the only
    # single-partition exchange left is over the per-range totals
    assert plan.count("SinglePartition") <= 1


def test_runs_shrink_to_one_per_board_before_the_first_shuffle(spark, small_root):
    from rarecast.operators import matrix as M
    from rarecast.sources import tables as T
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(M.unit_features(T.read_table(spark, small_root, "test_runs"), T.read_table(spark, small_root, "assembly_scans")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    below = plan[:plan.index("test_result")]  # from the result down to the filter on the runs
    assert "partial_" in below[below.rindex("Exchange"):]


def test_ranks_and_running_sums_shuffle_their_rows_once(spark):
    from rarecast.operators.ordering import sorted_ranges, summed_ranges
    rows = spark.range(1000).selectExpr("id * 7 % 1000 key", "1L n")
    for placed in (sorted_ranges(rows, ["key"], 5), summed_ranges(rows, ["key"], ["n"], 5)):
        assert _plan(placed).count("Exchange") == 1
        assert placed.groupBy("_range").count().count() == 5
