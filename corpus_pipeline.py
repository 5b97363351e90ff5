"""Clean a corpus of documents and mix its sources for training.

Every stage takes all documents that the one before it kept.  Results between
stages are written as Parquet to the session's shared folder, so a lost
executor costs a re-read and no stage runs twice.

Run with ``spark-submit corpus_pipeline.py <folder with documents.parquet and
benchmark.parquet> <output folder>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.benchmark_search import find_contamination
from rarecast.llm.line_dedup import dedup_lines
from rarecast.llm.mixing import mix_sources
from rarecast.llm.near_dup import near_duplicate_groups
from rarecast.llm.packing import keep_batches_small
from rarecast.llm.quality import quality_verdicts
from rarecast.session import write_run_table

#: Words of a shingle when near-duplicates are removed: longer ones let documents stay that differ in scattered words.
SHINGLE_WORDS = 5


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed rules and lie near the others of their language and source."""
    keep_batches_small(spark)
    return quality_verdicts(docs).filter("kept").select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one; documents of which no line is left go."""
    keep_batches_small(spark)
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cleaned = dedup_lines(docs, carry=others).filter("n_kept > 0")
    columns = {c: F.col(f"doc.`{c}`") for c in others} | {"text": F.col("text"), "n_chars": F.length("text")}
    return cleaned.select(*(columns[c].cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, and one row of it.

    Documents without words belong to no group and stay.
    """
    keep_batches_small(spark)
    kept = near_duplicate_groups(docs, words=SHINGLE_WORDS).filter("first")
    repeated = kept.filter("component is not null and first_rows > 1").dropDuplicates(["component"])
    return kept.filter("component is null or first_rows = 1").union(repeated).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    keep_batches_small(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).filter("not contaminated").select("doc.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of every source up to its target; ``copies`` says how often each is to be used.

    It replaces a column of that name.
    """
    keep_batches_small(spark)
    own = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != "copies"]
    return mix_sources(docs).filter("copies > 0").select(*own, "copies")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_run_table(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
