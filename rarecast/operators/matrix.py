"""The labelled return matrix: passing boards that reached assembly, joined to repairs.

Flow: passing runs -> semi join to assembly (no fan-out) -> drop repeated
runs -> one row per board (earliest run) -> left join to repair tickets
(``y``) -> top-k symptom legend -> suffix indicators -> sampling bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.functions.columns import keyed_bucket
from rarecast.operators.dedup import one_row_per_unit

# Test results that count as a pass in the test log (exact text, no folding).
PASS_RESULTS = ("PASS", "Pass")
BUCKET_SALT = "bucket"
SYMPTOM_COLUMNS = (("check_in_code", "code"), ("fail_location", "location"))

LEGEND_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("n", T.LongType()),
])


def passing_runs(runs: DataFrame, results: Sequence[str] = PASS_RESULTS) -> DataFrame:
    """Runs whose test_result is exactly one of ``results``."""
    return runs.where(F.col("test_result").isin(list(results)))


def reached_assembly(runs: DataFrame, assembly: DataFrame) -> DataFrame:
    """Runs of boards seen at assembly; a semi join, so repeated scans never multiply runs."""
    seen = assembly.select(F.col("mlb_sn").alias("serial_number"))
    return runs.join(seen, "serial_number", "left_semi")


def unit_features(runs: DataFrame, assembly: DataFrame, keep_start: bool = False) -> DataFrame:
    """One row per passing board that reached assembly, from its earliest run.

    Columns: serial_number, items, version, line, machine, slot, hour, and with
    ``keep_start`` test_start_time.  Among
    equally early runs, one with measurements wins.  Runs are reduced to one
    per board before the join, partly before any shuffle, so a board that is
    retested all day costs no more than others.
    """
    boards = passing_runs(runs).select("serial_number", "test_start_time", "items", "version", "line", "machine",
                                       "slot", "hour")
    units = reached_assembly(one_row_per_unit(boards, prefer=[F.col("items").isNull()]), assembly)
    return units if keep_start else units.drop("test_start_time")


def narrow_units(runs: DataFrame, assembly: DataFrame) -> DataFrame:
    """The boards of :func:`unit_features` with ``has_items`` in place of their measurement maps."""
    first = F.min(F.struct("test_start_time", F.col("items").isNull().alias("no_items")))
    units = passing_runs(runs).groupBy("serial_number").agg((~first["no_items"]).alias("has_items"))
    return reached_assembly(units, assembly)


def label_units(units: DataFrame, repairs: DataFrame) -> DataFrame:
    """Left join boards to their repair tickets; ``y`` is 1 on rows with a ticket.

    A board with several tickets gives one row per ticket.
    """
    tickets = repairs.select("serial_number", "check_in_code", "fail_location",
                             F.lit(1).alias("_ticket"))
    joined = units.join(tickets, "serial_number", "left")
    return joined.withColumn("y", F.col("_ticket").isNotNull().cast("int")).drop("_ticket")


def top_symptoms(labelled: DataFrame, k: int = 4) -> DataFrame:
    """Legend of the k commonest check-in codes and fail locations among returned rows.

    Counted over ``y = 1`` rows with no NULL in the key, items and both
    symptom columns; repeats count each time; ties go to the smaller value.
    Each top-k is a per-partition top-k merged once (no global sort).
    """
    population = labelled.where(
        (F.col("y") == 1) & F.col("serial_number").isNotNull() & F.col("has_items")
        & F.col("check_in_code").isNotNull() & F.col("fail_location").isNotNull())
    parts = []
    for column, _ in SYMPTOM_COLUMNS:
        counts = population.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        top = counts.orderBy(F.desc("n"), F.asc("value")).limit(k)
        parts.append(top.select(F.lit(column).alias("column_name"), "value", "n"))
    legend = parts[0].unionByName(parts[1])
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return legend.select("column_name", F.row_number().over(w).cast("int").alias("rank"), "value", "n")


def legend_values(legend: DataFrame) -> dict[str, list[str]]:
    """Bring the (at most 2k-row) legend to the driver as ordered value lists."""
    rows = legend.select("column_name", "rank", "value").collect()
    out: dict[str, list[str]] = {c: [] for c, _ in SYMPTOM_COLUMNS}
    for row in sorted(rows, key=lambda r: (r["column_name"], r["rank"])):
        out[row["column_name"]].append(row["value"])
    return out


def add_indicators(labelled: DataFrame, top: dict[str, list[str]], k: int = 4) -> DataFrame:
    """``code_i`` / ``location_i`` is 1 when the value ends literally with the i-th top value."""
    cols = []
    for column, prefix in SYMPTOM_COLUMNS:
        values = top.get(column, [])
        for i in range(k):
            if i < len(values):
                flag = F.coalesce(F.col(column).endswith(F.lit(values[i])).cast("int"), F.lit(0))
            else:
                flag = F.lit(0)
            cols.append(flag.alias(f"{prefix}_{i + 1}"))
    return labelled.select("*", *cols)


def add_bucket(df: DataFrame, seed: int = 42, key: str = "serial_number") -> DataFrame:
    """Sampling bucket 1..100 that depends only on the board serial and ``seed``."""
    return df.withColumn("bucket", keyed_bucket(f"{BUCKET_SALT}:{seed}", F.col(key)))


def labelled_units(runs: DataFrame, assembly: DataFrame, repairs: DataFrame, with_items: bool = True) -> DataFrame:
    """Boards that reached assembly, one row per repair ticket, with ``y`` and ``has_items``.

    Without ``with_items`` no measurement map is shuffled or returned.
    """
    if not with_items:
        return label_units(narrow_units(runs, assembly), repairs)
    units = unit_features(runs, assembly).select("serial_number", "items", F.col("items").isNotNull().alias("has_items"))
    return label_units(units, repairs)


def finish_matrix(labelled: DataFrame, k: int = 4, seed: int = 42,
                  narrow: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Legend, indicators and bucket on top of labelled rows.

    The legend counts ``narrow``, the same rows without measurements.  If it
    isn't given, ``labelled`` is read twice, so pass a written or checkpointed
    table to avoid recomputing the joins behind it.
    """
    legend = top_symptoms(labelled if narrow is None else narrow, k)
    top = legend_values(legend)
    matrix = add_bucket(add_indicators(labelled, top, k), seed)
    flags = [f"{p}_{i}" for _, p in SYMPTOM_COLUMNS for i in range(1, k + 1)]
    items = [c for c in ("items",) if c in labelled.columns]
    ordered = ["serial_number", *items, "check_in_code", "fail_location", "y", *flags, "bucket"]
    return matrix.select(*ordered), legend


def return_matrix(runs: DataFrame, assembly: DataFrame, repairs: DataFrame, k: int = 4,
                  seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Build the labelled matrix and its symptom legend from already-filtered inputs.

    Returns ``(matrix, legend)``.  The legend is tiny and is computed first;
    the matrix embeds its values as literals, so no join to it is needed.
    """
    return finish_matrix(labelled_units(runs, assembly, repairs), k, seed)


def select_target(matrix: DataFrame, top: dict[str, list[str]],
                  target: tuple[str, str] | None = None, code: str | None = None,
                  location: str | None = None) -> DataFrame:
    """Attach ``label``: a top-code indicator, else a top-location indicator, else ``y``.

    ``target`` is ``('code', value)`` or ``('location', value)``; ``code`` and
    ``location`` may be given together, in which case a code in the legend wins.
    """
    if target is not None:
        kind, value = target
        if kind == "code":
            code = value
        elif kind == "location":
            location = value
        else:
            raise ValueError(f"unknown target kind {kind!r}")
    label = F.col("y")
    codes = top.get("check_in_code", [])
    locations = top.get("fail_location", [])
    if code is not None and code in codes:
        label = F.col(f"code_{codes.index(code) + 1}")
    elif location is not None and location in locations:
        label = F.col(f"location_{locations.index(location) + 1}")
    return matrix.withColumn("label", label.cast("int"))


def return_rate_by_meta(units: DataFrame, repairs: DataFrame) -> DataFrame:
    """Boards, returned boards and return rate per (line, machine)."""
    returned = repairs.where(F.col("serial_number").isNotNull()).select("serial_number").distinct() \
        .withColumn("_returned", F.lit(1))
    flagged = units.select("serial_number", "line", "machine").join(returned, "serial_number", "left")
    out = flagged.groupBy("line", "machine").agg(
        F.count("*").alias("n_boards"),
        F.count("_returned").alias("n_returned"))
    return out.withColumn("return_rate", F.col("n_returned").cast("double") / F.col("n_boards"))


def return_rate_by_age(assembly: DataFrame, repairs: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Boards, returned boards and return rate per assembly month and age in weeks.

    A board is assembled on its first day in ``assembly`` and returns with its
    first ticket from that day on.  It counts for an age only if the tickets
    reach that far, so all boards of a row were watched equally long.
    """
    boards = assembly.groupBy(F.col("mlb_sn").alias("serial_number")).agg(F.min("day").alias("day")) \
        .withColumn("assembled", F.col("day").try_cast("date"))
    dates = repairs.select("serial_number", F.substring("add_date", 1, 10).try_cast("date").alias("returned"))
    horizon = dates.agg(F.max("returned").alias("horizon"))
    # a board has few distinct return dates however often its tickets repeat
    seen = boards.join(dates.distinct(), "serial_number", "left").groupBy("serial_number", "day", "assembled").agg(
        F.min(F.when(F.col("returned") >= F.col("assembled"), F.datediff("returned", "assembled"))).alias("age"))
    aged = seen.crossJoin(F.broadcast(horizon)).select(
        F.substring("day", 1, 7).alias("assembly_month"), "assembled", "horizon", "age",
        F.explode(F.array(*(F.lit(w) for w in weeks))).alias("weeks"))
    watched = aged.where(F.datediff("horizon", "assembled") >= 7 * F.col("weeks"))
    out = watched.groupBy("assembly_month", "weeks").agg(
        F.count("*").alias("n_boards"), F.count_if(F.col("age") <= 7 * F.col("weeks")).alias("n_returned"))
    return out.withColumn("return_rate", F.col("n_returned") / F.col("n_boards"))
