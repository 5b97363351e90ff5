"""Positional text: tab-separated extracts, click lines and LIBSVM lines.

Lines come from a table, or from text files by :func:`rarecast.sources.files.read_lines`,
as one string column and are split with ``split(..., -1)`` so
empty fields stay empty text (the CSV reader would turn them into NULL).
Short lines are set aside with a count instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field positions of the FCT test-log extract (0-based); 6 and 9 are unused.
FCT_EXTRACT_FIELDS = {
    0: "serial_number", 1: "test_result", 2: "fct_test_time", 3: "version", 4: "line",
    5: "machine", 7: "slot", 8: "items", 10: "model", 11: "station",
}
FCT_EXTRACT_MIN_FIELDS = 12


def split_fields(line: Column, sep: str = "\t") -> Column:
    """All fields of a line, trailing empty ones included."""
    return F.split(line, sep, -1)


def read_positional(lines: DataFrame, fields: dict[int, str], min_fields: int, sep: str = "\t",
                    line_col: str = "line", keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split lines into named columns by position.

    Returns ``(parsed, set_aside)``: lines with fewer than ``min_fields``
    fields go to ``set_aside`` (with their field count) instead of raising.
    """
    parts = lines.select(*keep, F.col(line_col).alias("_line"), split_fields(F.col(line_col), sep).alias("_f"))
    ok = F.size("_f") >= min_fields
    parsed = parts.where(ok).select(*keep, *[F.col("_f")[i].alias(name) for i, name in sorted(fields.items())])
    set_aside = parts.where(~ok).select(*keep, F.col("_line").alias(line_col), F.size("_f").alias("n_fields"))
    return parsed, set_aside


def parse_fct_extract(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Named columns of the FCT extract; lines with fewer than 12 fields are set aside."""
    return read_positional(lines, FCT_EXTRACT_FIELDS, FCT_EXTRACT_MIN_FIELDS)


def set_aside_count(set_aside: DataFrame) -> DataFrame:
    return set_aside.agg(F.count("*").alias("n_set_aside"))


# Click lines: a 0/1 label then 39 categorical fields, tab- or comma-separated.
CLICK_FIELDS = 39


def parse_click_lines(lines: DataFrame, n_fields: int = CLICK_FIELDS, keys: tuple[str, ...] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """Wide form ``(*keys, label, feats)`` of accepted click lines, and the rejected lines.

    Tabs become commas, then the line is split on commas.  A line is accepted
    when it has exactly ``1 + n_fields`` fields and its label is 0 or 1.
    ``feats[i]`` is the text of feature ``i`` ('' is a real category).
    """
    parts = lines.select(*keys, "line", F.split(F.translate("line", "\t", ","), ",", -1).alias("_f"))
    label_text = F.col("_f")[0]
    ok = (F.size("_f") == n_fields + 1) & label_text.isin("0", "1")
    accepted = parts.where(ok).select(
        *keys, label_text.cast("int").alias("label"),
        F.slice("_f", 2, n_fields).alias("feats"))
    rejected = parts.where(~ok).select(*keys, "line", F.size("_f").alias("n_fields"))
    return accepted, rejected


def click_pairs(accepted: DataFrame) -> DataFrame:
    """Long form: one row per (line_id, feature_id) with its value text."""
    return accepted.select("line_id", "label", F.posexplode("feats").alias("feature_id", "value")) \
        .withColumn("feature_id", F.col("feature_id").cast("int"))


def parse_libsvm(lines: DataFrame, id_col: str = "point_id") -> DataFrame:
    """``label index:value ...`` lines into label, 0-based indices and values.

    ``num_features`` is the largest 1-based index over the whole table, so
    every vector has that size.  A line with no entries gives empty arrays.
    """
    toks = lines.select(id_col, F.split(F.trim("line"), " ", -1).alias("_t"))
    entries = F.filter(F.slice("_t", 2, 1 << 30), lambda t: t != "")
    pairs = F.transform(entries, lambda t: F.split(t, ":", 2))
    parsed = toks.select(
        id_col,
        F.col("_t")[0].cast("double").alias("label"),
        F.transform(pairs, lambda p: (p[0].cast("int") - 1)).alias("indices"),
        F.transform(pairs, lambda p: p[1].cast("double")).alias("values"))
    size = parsed.agg(F.max(F.array_max("indices") + 1).cast("int").alias("num_features"))
    return parsed.crossJoin(F.broadcast(size))
