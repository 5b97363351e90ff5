"""Language-model scores of documents by stupid backoff over corpus n-grams.

A word that follows two others scores count(all three) / count(the two); if
the three occur in no other document, 0.4 times the score of the last two, and
so on down to the single word.  All counts leave the scored document out, so
that a text can't vouch for itself.  The score of a document is the mean of the
base-10 logarithms over its words.

The counts are a join.  Texts are taken in chunks; every chunk emits its distinct
n-grams, the hash of an n-gram names its part of the count table, each part adds
up what all chunks sent and answers every chunk with the totals of its n-grams,
and the chunk's documents sum their scores.  Rows of the join hold the sorted
hashes of one chunk and part, which compress to about five bytes for an n-gram.
A frequent n-gram is one entry for each chunk, so no part runs hot.

Defined cases: a null or empty text has no words and a null score; repeated rows
count as documents of their own and so know each other's n-grams; an n-gram
never crosses documents; a word that no other document has counts as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.llm.words import SLICE_BYTES, hash_words, mix, text_slices
from rarecast.session import write_run_table

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 12 << 20
#: The upper 52 bits of a hash name an n-gram; fewer bits make smaller rows, and 10^13 n-grams still rarely meet.
_KEY_BITS = 52


def squeeze(values: np.ndarray) -> bytes:
    """Compress 64-bit values byte by byte of their width: sorted hashes and small counts repeat their upper bytes."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes())


def expand(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


class Grams:
    """The n-grams of one size in a chunk, sorted by hash."""

    def __init__(self, keys: np.ndarray, places: np.ndarray, texts: np.ndarray):
        order = np.argsort(keys, kind="stable")  # places of equal keys stay in order of their texts
        keys, self.places = keys[order], places[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        self.unique, self.entry = keys[new], np.cumsum(new, dtype=np.int32) - 1
        self.counts = np.bincount(self.entry, minlength=len(self.unique)).astype(np.int64)
        texts = texts[self.places]
        new[1:] |= texts[1:] != texts[:-1]
        run = np.cumsum(new, dtype=np.int32) - 1
        self.own = np.bincount(run)[run] if len(run) else run

    def elsewhere(self, totals: np.ndarray, n: int) -> np.ndarray:
        """For every place the count outside of its own text; 0 where no n-gram of this size ends."""
        out = np.zeros(n, np.int64)
        out[self.places] = totals[self.entry] - self.own
        return out


def grams(words: np.ndarray, begins: np.ndarray, order: int) -> Iterator[Grams]:
    """N-grams of 1 to ``order`` words by the place of their last word."""
    texts = np.repeat(np.arange(len(begins) - 1, dtype=np.int32), np.diff(begins))
    within = (np.arange(len(words)) - begins[:-1][texts]).astype(np.int32)
    keys = words
    for size in range(1, order + 1):
        if size > 1:
            keys = np.concatenate((keys[:1], mix(keys[:-1] * np.uint64(0xD1342543DE82EF95) + words[1:])))
        places = np.flatnonzero(within >= size - 1).astype(np.int32)
        yield Grams(keys[places] >> np.uint64(64 - _KEY_BITS), places, texts)


def _chunks(id_type: pa.DataType, chunk_bytes: int):
    schema = pa.schema([("ids", pa.list_(id_type)), ("begins", pa.binary()), ("vocabulary", pa.binary()), ("words", pa.binary())])

    def pack(ids: list, words: list, begins: list) -> pa.RecordBatch:
        words = np.concatenate(words)
        vocabulary, numbers, counts = np.unique(words, return_inverse=True, return_counts=True)
        often = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which compress better
        rank = np.empty(len(often), np.int64)
        rank[often] = np.arange(len(often))
        vocabulary, numbers = vocabulary[often], rank[numbers]
        begins = np.concatenate((np.zeros(1, np.int64), np.cumsum(np.concatenate(begins))))
        return pa.record_batch([pa.array([ids], schema.field("ids").type),
                                *(pa.array([squeeze(x)], pa.binary()) for x in (begins, vocabulary, numbers.astype(np.int64)))],
                               schema=schema)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, lengths, size = [], [], [], 0
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text"), min(chunk_bytes, SLICE_BYTES)):
                if size and size + len(data) > chunk_bytes:
                    yield pack(ids, words, lengths)
                    ids, words, lengths, size = [], [], [], 0
                hashes, at = hash_words(data, offsets)
                ids += batch.column("id")[row:row + len(offsets) - 1].to_pylist()
                words.append(hashes)
                lengths.append(np.diff(at))
                size += len(data)
        if words:
            yield pack(ids, words, lengths)

    return chunks


def _read_chunk(begins: bytes, vocabulary: bytes, words: bytes) -> tuple[np.ndarray, np.ndarray]:
    return expand(vocabulary)[expand(words, np.int64)], expand(begins, np.int64)


def _emit(order: int, bits: int):
    """Rows of the join: the distinct n-grams of a chunk that fall into one part."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, begins = _read_chunk(row["begins"], row["vocabulary"], row["words"])
                for size, g in enumerate(grams(words, begins, order), 1):
                    ends = np.searchsorted(g.unique >> np.uint64(_KEY_BITS - bits), np.arange(1 << bits), "right")
                    spans = [(part, a, b) for part, (a, b) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())) if b > a]
                    yield pa.record_batch(
                        [pa.array([part * order + size - 1 for part, _, _ in spans], pa.int64()),
                         pa.array([row["chunk"]] * len(spans), pa.int64()),
                         pa.array([squeeze(np.diff(g.unique[a:b], prepend=np.uint64(0))) for _, a, b in spans], pa.binary()),
                         pa.array([squeeze(g.counts[a:b]) for _, a, b in spans], pa.binary())],
                        names=["part", "chunk", "keys", "counts"])

    return emit


def _count_part(rows: pa.Table) -> pa.Table:
    """Add up one part of the count table and answer every chunk in the order of its keys."""
    keys = [np.cumsum(expand(k)) for k in rows["keys"].to_pylist()]  # sent as differences
    ends = np.cumsum([len(k) for k in keys])
    unique, entry = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([expand(c, np.int64) for c in rows["counts"].to_pylist()])
    totals = np.zeros(len(unique), np.int64)
    np.add.at(totals, entry, counts)
    answers = np.split(totals[entry], ends[:-1])
    return pa.table({"part": rows["part"], "chunk": rows["chunk"], "totals": pa.array([squeeze(a) for a in answers], pa.binary())})


def backoff_scores(words: np.ndarray, begins: np.ndarray, totals: list[np.ndarray], all_words: int) -> np.ndarray:
    """Mean log score of every text of a chunk; ``totals`` holds the counts of its sorted n-grams by size."""
    n_words = np.diff(begins)
    n = len(words)
    known = [g.elsewhere(t, n) for g, t in zip(grams(words, begins, len(totals)), totals)]
    others = np.repeat(np.maximum(all_words - n_words, 1), n_words)
    score = np.log10(np.maximum(known[0], 1) / others)
    within = np.arange(n) - np.repeat(begins[:-1], n_words)
    for size in range(1, len(known)):
        context = np.concatenate((np.ones(1, np.int64), known[size - 1][:-1]))
        seen = known[size] > 0
        score = np.where(seen, np.log10(np.maximum(known[size], 1) / np.maximum(context, 1)),
                         np.where(within >= size, score + np.log10(BACKOFF), score))
    sums = np.concatenate((np.zeros(1), np.cumsum(score)))
    with np.errstate(invalid="ignore", divide="ignore"):
        return (sums[begins[1:]] - sums[begins[:-1]]) / n_words


def _score(order: int, all_words: int, id_type: pa.DataType):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, begins = _read_chunk(row["begins"], row["vocabulary"], row["words"])
                answers: list[list] = [[] for _ in range(order)]
                for answer in sorted(row["answers"], key=lambda a: a["part"]):
                    answers[answer["part"] % order].append(expand(answer["totals"], np.int64))
                totals = [np.concatenate(a) if a else np.empty(0, np.int64) for a in answers]
                scores = backoff_scores(words, begins, totals, all_words)
                yield pa.record_batch([pa.array(row["ids"], id_type), pa.array(np.diff(begins)),
                                       pa.array(scores, mask=np.isnan(scores))], names=["id", "n_words", "score"])

    return score


def score_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", order: int = ORDER,
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every row of ``docs``: its id, ``n_words`` and ``score`` (null without words)."""
    spark = docs.sparkSession
    id_type = docs.schema[doc_id].dataType
    arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type.simpleString()]
    chunk_type = T.StructType([T.StructField("ids", T.ArrayType(id_type)), *(T.StructField(c, T.BinaryType()) for c in ("begins", "vocabulary", "words"))])
    chunks = docs.select(docs[doc_id].alias("id"), docs[text].alias("text")).mapInArrow(_chunks(arrow_type, chunk_bytes), chunk_type)
    # written once: the n-grams sent and the answers received must be those of the same chunk
    chunks = write_run_table(chunks.withColumn("chunk", F.monotonically_increasing_id()), "text_chunks")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(2, (partitions - 1).bit_length())
    sent = chunks.mapInArrow(_emit(order, bits), "part long, chunk long, keys binary, counts binary")
    answers = sent.groupBy("part").applyInArrow(_count_part, "part long, chunk long, totals binary")
    answers = answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "totals")).alias("answers"))
    all_words = chunks.select(_chunk_words("begins").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    joined = chunks.join(answers, "chunk", "left").withColumn("answers", F.coalesce("answers", F.array()))
    schema = T.StructType([T.StructField("id", id_type), T.StructField("n_words", T.LongType()), T.StructField("score", T.DoubleType())])
    return joined.mapInArrow(_score(order, all_words, arrow_type), schema).withColumnRenamed("id", doc_id)


@F.arrow_udf(T.LongType())
def _chunk_words(begins: pa.Array) -> pa.Array:
    return pa.array([int(expand(b, np.int64)[-1]) for b in begins.to_pylist()], pa.int64())
