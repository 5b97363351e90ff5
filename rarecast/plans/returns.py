"""Return-prediction jobs over the factory tables.

Default parameters: model ``K41`` at station ``FCT``, runs loaded from
``2026-03-02_00`` over a 118-day span, assembly scans up to ``2026-12-31``,
and the top 4 symptoms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.operators import matrix as M
from rarecast.operators import sampling as S
from rarecast.session import case_sensitive, write_table
from rarecast.sources import tables as T

MODEL = "K41"
STATION = "FCT"
START = "2026-03-02"
SPAN_DAYS = 118
AS_OF = "2026-12-31"
TOP_K = 4


def board_runs(spark: SparkSession, root: str, model: str = MODEL, station: str = STATION, start: str = START,
               span_days: int = SPAN_DAYS, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Test runs and assembly scans that the boards of one model come from."""
    runs = T.test_runs_in_window(T.read_table(spark, root, "test_runs"), model, station, start, span_days)
    assembly = T.assembly_in_range(T.read_table(spark, root, "assembly_scans"), model, start, as_of)
    return runs, assembly


def unit_features(spark: SparkSession, root: str, model: str = MODEL, station: str = STATION,
                  start: str = START, span_days: int = SPAN_DAYS, as_of: str = AS_OF) -> DataFrame:
    """One measurement map and run metadata per passing board that reached assembly.

    Writes ``unit_items`` (serial_number, items) and ``unit_meta`` (serial_number,
    version, line, machine, slot, hour), two tables sharing the board key.
    """
    runs, assembly = board_runs(spark, root, model, station, start, span_days, as_of)
    units = M.unit_features(runs, assembly)
    written = write_table(units, spark, "unit_features")
    write_table(written.select("serial_number", "items"), spark, "unit_items")
    write_table(written.select("serial_number", "version", "line", "machine", "slot", "hour"), spark, "unit_meta")
    return written


def labelled_boards(spark: SparkSession, root: str, model: str | None = MODEL, station: str = STATION,
                    start: str | None = START, span_days: int = SPAN_DAYS, as_of: str | None = AS_OF,
                    with_items: bool = False) -> DataFrame:
    """Boards that reached assembly, one row per repair ticket; ``model=None`` takes the whole fleet."""
    runs = T.test_runs_in_window(T.read_table(spark, root, "test_runs"), model, station,
                                 start, span_days if start is not None else None)
    assembly = T.assembly_in_range(T.read_table(spark, root, "assembly_scans"), model,
                                   start if model is not None else None, as_of if model is not None else None)
    return M.labelled_units(runs, assembly, T.read_table(spark, root, "repair_records"), with_items)


def build_return_matrix(spark: SparkSession, root: str, k: int = TOP_K, seed: int = 42, name: str = "return_matrix",
                        with_items: bool = True, **window) -> tuple[DataFrame, DataFrame]:
    """Write the labelled matrix and its legend; return both, read back from the tables."""
    # the legend must be known first and needs no measurements, so these are written once, with the matrix
    narrow = write_table(labelled_boards(spark, root, **window), spark, f"{name}_labelled")
    labelled = labelled_boards(spark, root, with_items=True, **window) if with_items else narrow
    matrix, legend = M.finish_matrix(labelled, k=k, seed=seed, narrow=narrow)
    legend = write_table(legend, spark, f"{name}_legend")
    matrix = write_table(matrix, spark, name)
    return matrix, legend


def sampling_rows(spark: SparkSession, root: str, **window) -> DataFrame:
    """Serial, ``y`` and bucket of every return matrix row, read without any measurement."""
    return M.add_bucket(labelled_boards(spark, root, **window).select("serial_number", "y"))


def return_matrix(spark: SparkSession, root: str, **params) -> DataFrame:
    """Each passing board of one model and station that reached assembly, labelled returned or
    not, with top-symptom indicators and a sampling bucket."""
    return build_return_matrix(spark, root, **params)[0]


def return_matrix_without_items(spark: SparkSession, root: str, **params) -> DataFrame:
    """The return matrix without its measurement maps, small enough to hand to analysts."""
    return build_return_matrix(spark, root, with_items=False, **params)[0]


def label_matrix(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Fleet-wide matrix: every passing FCT board of any model that reached assembly."""
    return build_return_matrix(spark, root, model=None, start=None, as_of=None, k=k, name="label_matrix")[0]


def top_return_symptoms(spark: SparkSession, root: str, **params) -> DataFrame:
    """The k commonest check-in codes and fail locations among returned boards."""
    return build_return_matrix(spark, root, with_items=False, **params)[1]


def select_target(spark: SparkSession, root: str, target: tuple[str, str] | None = None) -> DataFrame:
    """Training label of the return matrix; by default the rank-1 check-in code indicator."""
    matrix, legend = build_return_matrix(spark, root, with_items=False)
    top = M.legend_values(legend)
    if target is None and top["check_in_code"]:
        target = ("code", top["check_in_code"][0])
    out = M.select_target(matrix, top, target)
    return out.select("serial_number", "check_in_code", "y", "label")


def return_rate_by_meta(spark: SparkSession, root: str) -> DataFrame:
    """Return rate of boards per production line and tester."""
    runs, assembly = board_runs(spark, root)
    units = M.unit_features(runs, assembly)
    repairs = T.read_table(spark, root, "repair_records")
    return M.return_rate_by_meta(units, repairs)


def return_rate_by_age(spark: SparkSession, root: str, weeks: tuple[int, ...] = (4, 8, 12, 16)) -> DataFrame:
    """Share of boards back within some weeks of assembly, by assembly month: an early warning on new builds."""
    return M.return_rate_by_age(T.read_table(spark, root, "assembly_scans"), T.read_table(spark, root, "repair_records"),
                                weeks)


def assign_buckets(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Reproducible sampling bucket 1..100 for every board of the unit features."""
    runs, assembly = board_runs(spark, root)
    return S.assign_buckets(M.narrow_units(runs, assembly), seed)


def holdout_split(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """70/30 train/test split of the fleet-wide matrix by board."""
    rows = sampling_rows(spark, root, model=None, start=None, as_of=None)
    return S.holdout_split(rows, 0.3, seed).select("serial_number", "y", "split")


def sample_buckets(spark: SparkSession, root: str, buckets=(1, 2, 3)) -> DataFrame:
    """Matrix rows of either class in the listed buckets; the widened rows are written aside."""
    from rarecast.operators.profile import item_keys, widen_items
    matrix, _ = build_return_matrix(spark, root)
    picked = S.sample_buckets(matrix, buckets)
    keys = item_keys(picked)
    with case_sensitive(spark):
        write_table(widen_items(picked, keys, keep=["serial_number", "y", "bucket"]), spark,
                    "sample_buckets_wide", read_back=False)
    return picked.select("serial_number", "y", "bucket", F.size("items").alias("item_count")).withColumn(
        "item_count", F.when(F.col("item_count") >= 0, F.col("item_count")).cast("int"))


def sample_negatives(spark: SparkSession, root: str, buckets=(1, 2, 3, 4, 5), with_positives: bool = True) -> DataFrame:
    """Negatives in the listed buckets plus every positive: the training draw for rare returns."""
    return S.sample_negatives(sampling_rows(spark, root), buckets, with_positives).select("serial_number", "y", "bucket")


def undersample_ratio(spark: SparkSession, root: str, ratio: float = 0.1) -> DataFrame:
    """All returned rows plus the clean rows of buckets 1..round(100 * ratio)."""
    return S.undersample_ratio(sampling_rows(spark, root), ratio).select("serial_number", "y", "bucket")


def undersample_slice(spark: SparkSession, root: str, ratio: float = 0.07) -> DataFrame:
    """All returned rows plus the clean rows of bucket round(100 * ratio)."""
    return S.undersample_slice(sampling_rows(spark, root), ratio).select("serial_number", "y", "bucket")


def evaluation_population(spark: SparkSession, root: str, ratio: float = 0.01) -> DataFrame:
    """The three evaluation populations ('all', 'validate', 'leftover'), tagged by mode."""
    matrix = write_table(sampling_rows(spark, root), spark, "evaluation_rows")
    parts = [S.evaluation_population(matrix, mode, ratio).select(F.lit(mode).alias("mode"), "serial_number", "y", "bucket")
             for mode in S.EVALUATION_MODES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_test_log(spark: SparkSession, root: str, model: str = MODEL, station: str = STATION,
                  start: str = START, span_days: int = 6) -> DataFrame:
    """One model's runs at one station over an inclusive hour window, without repeated runs."""
    return T.scan_test_log(spark, root, model, station, start, span_days)


def scan_assembly_stage(spark: SparkSession, root: str, model: str = MODEL, start: str = START,
                        as_of: str = AS_OF) -> DataFrame:
    """Distinct assembly sightings of one model from a start day up to an as-of day."""
    return T.scan_assembly_stage(spark, root, model, start, as_of)


def scan_station_history(spark: SparkSession, root: str, model: str = MODEL, first_day: str = START,
                         last_day: str = "2026-03-15") -> DataFrame:
    """Station visits of one model over an inclusive day range."""
    return T.scan_station_history(spark, root, model, first_day, last_day)


def scan_repairs(spark: SparkSession, root: str, first_day: str = START, last_day: str = "2026-03-29") -> DataFrame:
    """Repair tickets of any model loaded over a four-week follow-up range."""
    return T.scan_repairs(spark, root, first_day, last_day)
