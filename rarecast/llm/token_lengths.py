"""Token counts as an exact length histogram.

Every text is encoded once with a byte-level BPE vocabulary; what remains is
one row for each distinct encoded length.  Suffix sums over that histogram
answer totals, quantiles and truncated totals for every context limit without
another pass over the texts.

Defined cases: a null or empty text has length 0; repeated rows count as often
as they occur; an empty table gives an empty histogram.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.operators.ordering import global_running_sums

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: File of the default vocabulary in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def with_token_count(docs: DataFrame, text: str = "text", name: str = "n_tokens",
                     vocabulary: str | None = None) -> DataFrame:
    """Add the encoded length of every text; ``vocabulary`` is the path of a rank file on the driver."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as ranks:
        shared = docs.sparkSession.sparkContext.broadcast(ranks.read())  # the vocabulary file, about 1 MB

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(shared.value).encode_ordinary
        return pa.array((len(encode(text.as_py() or "")) for text in texts), pa.int64(), size=len(texts))

    return docs.withColumn(name, count(docs[text]))


def length_histogram(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Histogram of encoded lengths with its suffix sums.

    One row for each ``n_tokens`` that occurs: ``n_docs`` texts have this
    length, ``docs_from`` have it or more and hold ``tokens_from`` tokens,
    ``share_to`` is the share of texts up to this length, and
    ``truncated_total`` the tokens left when every text is cut to it.
    """
    counts = (with_token_count(docs.select(docs[text].alias("text")), "text", vocabulary=vocabulary)
              .groupBy("n_tokens").agg(F.count("*").alias("n_docs")).withColumn("n", F.col("n_tokens") * F.col("n_docs")))
    summed = global_running_sums(counts, [F.desc("n_tokens")], ["n_docs", "n"])
    totals = summed.agg(F.max("cum_n_docs").alias("all_docs"), F.max("cum_n").alias("all_tokens"))  # one row
    return summed.crossJoin(F.broadcast(totals)).select(
        "n_tokens", "n_docs", F.col("cum_n_docs").alias("docs_from"), F.col("cum_n").alias("tokens_from"),
        ((F.col("all_docs") - F.col("cum_n_docs") + F.col("n_docs")) / F.col("all_docs")).alias("share_to"),
        (F.col("all_tokens") - F.col("cum_n") + F.col("n_tokens") * F.col("cum_n_docs")).alias("truncated_total"))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every text is cut to ``limit`` tokens, for any limit.

    The first row at or above the limit says how many texts are cut.
    """
    row = histogram.filter(F.col("n_tokens") >= limit).orderBy("n_tokens").first()
    if row is None:
        return histogram.agg(F.coalesce(F.max("truncated_total"), F.lit(0))).first()[0]
    return row["truncated_total"] - (row["n_tokens"] - limit) * row["docs_from"]


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the texts don't exceed; None for no texts."""
    return histogram.filter(F.col("share_to") >= share).agg(F.min("n_tokens")).first()[0]
