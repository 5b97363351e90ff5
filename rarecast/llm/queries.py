"""Corpus jobs over the tables of a data folder, one for each operator.

Every function takes ``(spark, root)``, reads its table whole as
``<root>/<name>.parquet`` and runs the operator with its production defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm import benchmark_search, byte_pairs, language_score, line_dedup, mixing, near_dup, page_text, private_data, quality, repeated_passages, token_lengths
from rarecast.llm.packing import keep_batches_small


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    keep_batches_small(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _hex_digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def outlier_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = quality.quality_verdicts(_table(spark, root, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", *(f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                         "base_failed", "kept", "distance")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean log score of every document's words under the n-grams of all other documents."""
    return language_score.score_documents(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_dup.near_duplicate_groups(_table(spark, root, "documents"), carry=["doc_id"])
    return groups.select("doc.doc_id", "n_shingles", "component_id", "kept")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat elsewhere, and a digest of what is left."""
    rest = repeated_passages.remove_repeats(_table(spark, root, "documents"), carry=["doc_id"])
    return rest.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of encoded document lengths with its suffix sums."""
    return token_lengths.length_histogram(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    mix = mixing.mix_sources(_table(spark, root, "documents"), carry=["doc_id"])
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and a digest of the items found."""
    found = benchmark_search.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"), carry=["doc_id"])
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _hex_digest(F.col("items")).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = page_text.extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return line_dedup.dedup_lines(_table(spark, root, "documents"), carry=["doc_id"]).select("doc.doc_id", "n_lines", "n_kept", "text")


def private_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of personal data in every document, its spans, and a digest of those that patterns alone confirm."""
    found = private_data.find_private_data(_table(spark, root, "documents"), carry=["doc_id"])
    names = [kind.name for kind in private_data.BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(names))

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return found.select("doc.doc_id", *map(count, names), F.sha2(private_data.span_list(base), 256).alias("base_sha256"),
                        private_data.span_list(F.col("spans")).alias("spans"))


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes that these decode to."""
    docs = _table(spark, root, "documents")
    ids = F.col("ids")
    return byte_pairs.encode_texts(docs, carry=["doc_id"]).select(
        "doc.doc_id", F.size(ids).cast("long").alias("n_tokens"), _hex_digest(ids.cast("array<string>")).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_ids(ids, byte_pairs.share_ranks(docs)), 256).alias("decoded_sha256"))
