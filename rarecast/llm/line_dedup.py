"""Corpus-wide line deduplication with a deletion-neighbourhood join.

A line goes when an earlier line of the corpus, by document id and then by
place, equals it or is at most one character edit away.

Two lines are one edit apart exactly if deleting the same place of both gives
the same string, or deleting one character of the longer gives the shorter.  So
every line emits the hashes of all strings with one character deleted, and a
join on equal hashes finds its neighbours; the edit distance of what is found is
then verified.  Groups of equal hashes only pass on their earliest line, never
pairs.

An edit lies in one half of a line and leaves the other as it is.  Only lines
that share half a line with another one emit their neighbourhood, which spares
most lines the work and loses no match.

All joins sort and merge.  Lines and texts that are written compressed look small
enough to broadcast when they aren't, and would all pass through the driver.

Defined cases: lines without a word are kept and never compared; lines under
``LEAST_CHARS`` characters are compared for equality only, since one edit there
makes another word; a null or empty text has no lines; rows with equal id and
text are one document and come out alike; a null id ranks behind all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.llm.packing import pack, unpack
from rarecast.llm.words import RunHashes, is_space, mix, text_slices
from rarecast.session import write_run_table

LEAST_CHARS = 20

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 2 ** 64))


def neighbourhood(line: str) -> tuple[np.ndarray, int]:
    """Hashes of the line with each of its characters deleted, and the hash of the whole line."""
    x = mix(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(77))
    power = np.cumprod(np.full(len(x), _STEP, np.uint64))
    sums = np.cumsum(x * power)
    before = np.concatenate((np.zeros(1, np.uint64), sums[:-1]))
    # characters behind the deleted one move up by one place
    return mix(before + (sums[-1] - sums) * _BACK), int(mix(sums[-1:]).view(np.int64)[0])


@F.arrow_udf(T.StructType([T.StructField("whole", T.LongType()), T.StructField("deleted", T.ArrayType(T.LongType()))]))
def _neighbourhood(lines: pa.Array) -> pa.Array:
    whole, deleted = [], []
    for line in lines.to_pylist():
        variants, own = neighbourhood(line)
        whole.append(own)
        deleted.append(variants.view(np.int64))
    return pa.StructArray.from_arrays([pa.array(whole, pa.int64()), pa.array(deleted, pa.list_(pa.int64()))],
                                      ["whole", "deleted"])


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash the lines of the texts in ``data`` that have a word.

    Returns each line's text, its place among the lines of the text, its hash, and
    four keys (0 for a short line).  A line shares one of them with every line
    one edit away: a half together with the longer line's length.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((breaks, offsets[1:])), kind="stable")
    n_lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    texts = np.repeat(np.arange(len(n_lines)), n_lines)
    places = np.arange(len(texts)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
    written = np.concatenate(([0], np.cumsum(~is_space(data))))
    some = written[ends] > written[starts]
    texts, places, starts, ends = texts[some], places[some], starts[some], ends[some]

    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(chars, starts)
    length = np.searchsorted(chars, ends) - first
    hashes = RunHashes(data)
    keys = []
    for longer in (length, length + 1):
        half = longer // 2
        middle, behind = chars[first + half], chars[first + length - (longer - half)]
        keys += [mix(hashes(starts, middle - starts) + (4 * longer).astype(np.uint64)),
                 mix(hashes(behind, ends - behind) + (4 * longer + 2).astype(np.uint64))]
    keys = [np.where(length < LEAST_CHARS, 0, key.view(np.int64)) for key in keys]
    return texts, places, mix(hashes(starts, ends - starts) + length.astype(np.uint64)).view(np.int64), *keys


_KEYS = ["k0", "k1", "k2", "k3"]
_LINE = [("place", T.IntegerType()), ("line", T.LongType()), *((k, T.LongType()) for k in _KEYS)]


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(*field) for field in _LINE])))
def _lines(column: pa.Array) -> pa.Array:
    kind = pa.struct([(name, pa.int32() if name == "place" else pa.int64()) for name, _ in _LINE])
    lists = [pa.array([], pa.list_(kind))]
    for _, data, offsets in text_slices(column):
        texts, places, *hashes = line_hashes(data, offsets)
        values = pa.StructArray.from_arrays([pa.array(places, pa.int32()), *map(pa.array, hashes)], fields=list(kind))
        lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(texts, np.arange(len(offsets))), pa.int32()), values).cast(pa.list_(kind)))
    return pa.concat_arrays(lists)


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_kept", T.LongType())]))
def _keep_lines(packed: pa.Array, places: pa.Array) -> pa.Array:
    """Texts without the lines that have a word and aren't named in ``places``."""
    texts, counts = [], []
    for text, kept in zip(unpack(packed), places.to_pylist()):
        kept, lines = set(kept or ()), text.split(b"\n")
        blank = [not line or line.isspace() for line in lines]
        texts.append(b"\n".join(line for i, line in enumerate(lines) if blank[i] or i in kept))
        counts.append((len(lines) - sum(blank), len(kept)))
    n_lines, n_kept = (pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))
    return pa.StructArray.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), n_lines, n_kept],
                                      ["text", "n_lines", "n_kept"])


@F.arrow_udf(T.ArrayType(T.StringType()))
def _pick_lines(packed: pa.Array, places: pa.Array) -> pa.Array:
    out = []
    for text, wanted in zip(unpack(packed), places.to_pylist()):
        lines = text.split(b"\n")
        out.append([lines[place].decode() for place in wanted])
    return pa.array(out, pa.list_(pa.string()))


def _neighbours(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Lines (``line``) that have an earlier line one edit away."""
    halves = lines.filter("k0 != 0").select("line", F.explode(F.array(*_KEYS)).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    near = halves.join(shared.hint("merge"), "half").select("line").distinct()
    # texts of the candidates, from the document that has them first
    wanted = lines.join(near.hint("merge"), "line").groupBy(F.col("first.id").alias("_i"), F.col("first.text").alias("_t")).agg(
        F.collect_list(F.struct("line", "first")).alias("wanted"))
    found = texts.join(wanted.hint("merge"), F.col("id").eqNullSafe(F.col("_i")) & (F.col("hash") == F.col("_t"))).select(F.explode(
        F.arrays_zip("wanted", _pick_lines("packed", "wanted.first.place").alias("body"))).alias("found"))
    # repeated rows have the same lines
    candidates = write_run_table(found.select("found.wanted.*", "found.body").dropDuplicates(["line"]), "line_candidates")

    emitted = candidates.select("line", "first", _neighbourhood("body").alias("n"))
    deleted = emitted.select("line", "first", F.posexplode("n.deleted").alias("at", "variant"))
    whole = emitted.select("line", "first", F.lit(-1).alias("at"), F.col("n.whole").alias("variant"))
    # a string that one line alone gives joins nothing
    variants = deleted.union(whole)
    joined = variants.groupBy("variant").agg(F.count("*").alias("n")).filter("n > 1").select("variant")
    variants = write_run_table(variants.join(joined.hint("merge"), "variant"), "line_variants")
    earliest = variants.groupBy("variant", "at").agg(F.min(F.struct("first", "line")).alias("e"))
    same_place = variants.join(earliest.hint("merge"), ["variant", "at"])
    ends = earliest.groupBy("variant").agg(F.min(F.when(F.col("at") < 0, F.col("e"))).alias("short"),
                                           F.min(F.when(F.col("at") >= 0, F.col("e"))).alias("long"))
    one_longer = (variants.join(ends.filter("short is not null and long is not null").hint("merge"), "variant")
                  .withColumn("e", F.when(F.col("at") < 0, F.col("long")).otherwise(F.col("short"))))
    pairs = (same_place.select("line", "first", "e").union(one_longer.select("line", "first", "e"))
             .filter(F.col("e.first") < F.col("first")).select("line", F.col("e.line").alias("other")).distinct())
    bodies = candidates.select("line", "body").hint("merge")
    return (pairs.join(bodies, "line").join(bodies.toDF("other", "other_body").hint("merge"), "other")
            .filter(F.levenshtein("body", "other_body", 1) >= 0).select("line").distinct())


def dedup_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """Remove from every text the lines that repeat an earlier one.

    Returns the columns named in ``carry`` (default: all) inside a struct
    ``doc``, the remaining ``text``, ``n_lines`` (lines with a word) and
    ``n_kept``.
    """
    carry = docs.columns if carry is None else carry
    own = [docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("hash")]  # together they name a document
    split = docs.select(*own, _lines(docs[text]).alias("lines")).select("id", "hash", F.inline("lines"))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", F.col("hash").alias("text"), "place"))
    lines = write_run_table(split.groupBy("line").agg(first.alias("first"), *(F.first(k).alias(k) for k in _KEYS)), "corpus_lines")

    packed = pack(docs[text]).alias("packed")
    dropped = _neighbours(lines.select("line", "first", *_KEYS), docs.select(*own, packed))
    kept = (lines.join(dropped.hint("merge"), "line", "left_anti").groupBy(F.col("first.id").alias("_i"), F.col("first.text").alias("_t"))
            .agg(F.collect_list("first.place").alias("places")))
    rest = docs.select(F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"), *own, packed)
    return (rest.join(kept.hint("merge"), F.col("id").eqNullSafe(F.col("_i")) & (F.col("hash") == F.col("_t")), "left")
            .select("doc", _keep_lines("packed", "places").alias("_r")).select("doc", "_r.*"))
