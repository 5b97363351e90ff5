"""Near-duplicate groups by b-bit MinHash, confirmed on full shingle sets.

1. Every text becomes its set of distinct shingles, of four words by default.  Texts with
   equal sets form one class, and only one row per class goes on.
2. Minima of ``N_HASHES`` hash functions give band keys for candidate
   generation; of each minimum only ``BITS`` low bits are kept and packed.
3. In each band bucket all classes are compared with the bucket's smallest
   one.  The packed signatures estimate the similarity by counting differing
   fields, corrected for fields that agree by chance; whatever may reach the
   threshold is confirmed on the full sets.  Confirmed links are contracted.
4. What is left in a bucket in different components is compared in blocks of
   bounded size, by bit counts first and then by sets of short shingle hashes.
   A block names only as many links as connect what is linked, never all pairs,
   and those are confirmed like the others.

At the threshold a pair misses all bands with probability 3e-6, and its
estimate falls below the margin with about the same.

Defined cases: a null or empty text, or one of white space alone, has no
shingles and is linked with nothing; a text shorter than a shingle is one shingle;
repeated rows are copies of each other; a null ``doc_id`` ranks behind all
others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.llm.components import components
from rarecast.llm.words import hash_words, mix, text_slices
from rarecast.session import write_run_table

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 24, 4
N_HASHES, BITS = 256, 4
#: Standard errors by which an estimate may miss the true similarity before a pair is ruled out.
MARGIN = 4.5
#: Classes of a bucket that are compared in one task.
BLOCK = 2000

_rng = np.random.default_rng(11)
_MULTIPLY = (_rng.integers(0, 2 ** 31, N_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_FLIP = _rng.integers(0, 2 ** 32, N_HASHES, dtype=np.uint32)[:, None]
_PLACE = _rng.integers(0, 2 ** 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWEST = np.uint64(0x1111111111111111)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Yield for every text its distinct shingle hashes in ascending order."""
    for _, data, offsets in text_slices(texts):
        words, at = hash_words(data, offsets)
        n = len(words) - size + 1
        rolled = np.zeros(max(n, 0), np.uint64)
        for k in range(size if n > 0 else 0):
            rolled += words[k:n + k] * _PLACE[k]
        rolled = mix(rolled)
        for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
            if end - begin >= size:
                shingles = np.sort(rolled[begin:end - size + 1])
                yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
            elif end > begin:
                yield mix((words[begin:end] * _PLACE[:end - begin]).sum(keepdims=True) + np.uint64(end - begin))
            else:
                yield np.empty(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(N_HASHES, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(x), 1024):
        np.minimum(least, ((x[None, at:at + 1024] ^ _FLIP) * _MULTIPLY).min(1), out=least)
    return least


def pack(least: np.ndarray) -> np.ndarray:
    """Keep the low bits of the minima, sixteen to a 64-bit word."""
    fields = (least.astype(np.uint64) & np.uint64(2 ** BITS - 1)).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(fields << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=1)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures along the last axis, corrected for chance agreement."""
    x = a ^ b
    x = x | (x >> np.uint64(1))
    x = (x | (x >> np.uint64(2))) & _LOWEST
    agree = 1 - np.bitwise_count(x).sum(-1, dtype=np.int64) / N_HASHES
    return (agree - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def least_estimate(percent: int) -> float:
    """Estimates below this are not links of ``percent`` similarity."""
    j = percent / 100
    agree = j + (1 - j) * 2.0 ** -BITS
    return j - MARGIN * (agree * (1 - agree) / N_HASHES) ** 0.5 / (1 - 2.0 ** -BITS)


def _sketch(texts: pa.Array, size: int) -> pa.Array:
    keys, sizes, packed, bands = [], [], [], []
    for shingles in shingle_sets(texts, size):
        sizes.append(len(shingles))
        if not len(shingles):
            keys.append(None), packed.append(None), bands.append(None)
            continue
        keys.append(shingles.sum().tobytes() + mix(shingles).sum().tobytes())
        least = minima(shingles)
        packed.append(pack(least).tobytes())
        wide = least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
        bands.append(mix((wide * _PLACE[:BAND_ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary()),
         pa.array(bands, pa.list_(pa.int64()))], ["key", "n", "packed", "bands"])


def _sketch_udf(size: int):
    def sketch(texts: pa.Array) -> pa.Array:
        return _sketch(texts, size)

    return F.arrow_udf(sketch, T.StructType([
        T.StructField("key", T.BinaryType()), T.StructField("n", T.LongType()),
        T.StructField("packed", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]))


def _set_bytes(size: int):
    def set_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts, size)], pa.binary())

    return F.arrow_udf(set_bytes, T.BinaryType())


@F.arrow_udf(T.DoubleType())
def _estimate_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    both = [np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(len(x), -1) for x in (a, b)]
    return pa.array(estimate(*both) if len(a) else [], pa.float64())


@F.arrow_udf(T.LongType())
def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                                        assume_unique=True)) for x, y in zip(a, b)], pa.int64())


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full sets are similar enough."""
    one, two = (sets.select(F.col("key").alias(k), F.col("shingles").alias(f"s{k}")) for k in ("a", "b"))
    joined = pairs.join(one, "a").join(two, "b")
    common = joined.select("a", "b", (F.length("sa") / 8).cast("long").alias("na"),
                           (F.length("sb") / 8).cast("long").alias("nb"), _common("sa", "sb").alias("common"))
    return common.filter(100 * F.col("common") >= percent * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


@F.arrow_udf(T.BinaryType())
def _short_set(sets: pa.Array, shift: pa.Array) -> pa.Array:
    """32 bits of every shingle hash of a set."""
    return pa.array([np.unique((np.frombuffer(x.as_buffer(), np.uint64) >> np.uint64(bits)).astype(np.uint32)).tobytes()
                     for x, bits in zip(sets, shift.to_pylist())], pa.binary())


def _similar(a: bytes, b: bytes, n_a: int, n_b: int, percent: int) -> bool:
    a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    common = len(np.intersect1d(a, b, assume_unique=True)) + n_a - len(a)  # hashes of a set that became equal
    return 100 * common >= percent * (n_a + n_b - common)


def _link_blocks(percent: int):
    bound = least_estimate(percent)

    def link(rows: pa.Table) -> pa.Table:
        """Links between different components of the classes in each block, as few as connect what is linked."""
        rows = rows.combine_chunks()
        packed = np.frombuffer(b"".join(rows["packed"].to_pylist()), np.uint64).reshape(len(rows), -1)
        bands = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        sizes, band, value, first, second, block = (rows[c].to_numpy() for c in ("n", "band", "value", "i", "j", "block"))
        sets, keys = rows["set"].to_pylist(), rows["key"].to_pylist()
        comp = np.unique(np.array([c.hex() for c in rows["comp"].to_pylist()]), return_inverse=True)[1]
        order = np.lexsort((block, second, first, value, band))
        groups = np.stack([x[order] for x in (band, value, first, second)])
        cuts = np.flatnonzero(np.append(True, (groups[:, 1:] != groups[:, :-1]).any(0)))
        found = []
        for members in np.split(order, cuts[1:]):
            i, j, nth = first[members[0]], second[members[0]], int(band[members[0]])
            left = members[block[members] == i]
            right = left if i == j else members[block[members] == j]
            for at, a in enumerate(left.tolist()):
                maybe = right[at + 1:] if i == j else right
                maybe = maybe[comp[maybe] != comp[a]]
                if not len(maybe):
                    continue
                n = sizes[maybe]
                maybe = maybe[100 * np.minimum(n, sizes[a]) >= percent * np.maximum(n, sizes[a])]
                # a pair that shares several bands is compared in the first of them
                maybe = maybe[~(bands[maybe, :nth] == bands[a, :nth]).any(1)]
                for b in maybe[estimate(packed[maybe], packed[a]) >= bound].tolist():
                    if comp[a] != comp[b] and _similar(sets[a], sets[b], sizes[a], sizes[b], percent):
                        found.append((keys[a], keys[b]))
                        comp[comp == comp[b]] = comp[a]
        return pa.table([pa.array([pair[k] for pair in found], pa.binary()) for k in (0, 1)], names=["a", "b"])

    return link


def _links_between(members: DataFrame, roots: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, shift: int) -> DataFrame:
    """Links (a, b) between classes that share a bucket and lie in different components."""
    labelled = members.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("comp", F.coalesce("root", "key"))
    mixed = (labelled.groupBy("band", "value").agg(F.min("comp").alias("lo"), F.max("comp").alias("hi"))
             .filter("lo != hi").select("band", "value"))
    n_blocks = F.ceil(F.col("size") / BLOCK)
    short = sets.select("key", _short_set("shingles", F.lit(shift)).alias("set"))
    parts = 4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (labelled.join(mixed, ["band", "value"]).join(classes.select("key", "n", "packed", "bands"), "key").join(short, "key")
              .withColumn("block", F.pmod(F.xxhash64("key"), n_blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
              .select("band", "value", "key", "comp", "n", "packed", "bands", "set", "block",
                      F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
              .withColumn("part", F.pmod(F.xxhash64("band", "value", "i", "j"), F.lit(parts))))
    return blocks.groupBy("part").applyInArrow(_link_blocks(percent), "a binary, b binary").distinct()


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          carry: list[str] | None = None, percent: int = SIMILARITY_PERCENT,
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """Group the rows of ``docs`` whose sets of ``words``-word shingles are linked by ``percent`` similarity or more.

    Returns the columns named in ``carry`` (default: all) inside a struct
    ``doc``, ``n_shingles``, ``component_id`` (the smallest id reachable) and
    ``kept`` (whether the row has that id).  As ids may be null or shared,
    ``component`` names the group itself (null without shingles), ``first``
    marks its first document by id and text, and ``first_rows`` is the number
    of rows with the row's id and text: over 1 for repeated rows.
    """
    carry = docs.columns if carry is None else carry
    own = [docs[doc_id].alias("_id"), F.xxhash64(docs[text]).alias("_text")]  # together they name a document
    rows = write_run_table(docs.select(*own, _sketch_udf(words)(docs[text]).alias("_s")).select("_id", "_text", "_s.*"), "shingle_sketches")
    classes = write_run_table(
        rows.filter("key is not null").groupBy("key")
        .agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_text")).alias("rep"), F.first("n").alias("n"),
             F.first("packed").alias("packed"), F.first("bands").alias("bands")), "shingle_classes")

    members = classes.select("key", F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(F.count("*").alias("size"), F.min("key").alias("least")).filter("size > 1")
    buckets = write_run_table(buckets, "band_buckets")
    members = write_run_table(members.join(buckets, ["band", "value"]), "band_members")
    sets = _candidate_sets(docs, text, doc_id, classes, members, words)

    # every class against the smallest of its bucket
    stars = members.filter("key != least").select(F.col("least").alias("a"), F.col("key").alias("b")).distinct()
    one, two = (classes.select(F.col("key").alias(k), F.col("packed").alias(f"p{k}")) for k in ("a", "b"))
    stars = (stars.join(one, "a").join(two, "b")
             .filter(_estimate_udf("pa", "pb") >= least_estimate(percent)).select("a", "b"))
    links = write_run_table(_confirm(stars, sets, percent), "near_links")
    roots = write_run_table(components(links), "near_components")

    # what buckets still hold in different components
    for shift in (32, 16, 0):
        found = write_run_table(_links_between(members, roots, classes, sets, percent, shift), "near_links")
        more = write_run_table(_confirm(found, sets, percent), "near_links")
        links = links.union(more)
        roots = write_run_table(components(links), "near_components")
        if more.count() == found.count():
            break  # else a pair that only seemed linked may hide a link; other bits tell them apart

    ids = classes.select("key", "rep").join(
        roots.withColumnRenamed("node", "key"), "key", "left").withColumn("comp", F.coalesce("root", "key"))
    firsts = ids.groupBy("comp").agg(F.min("rep._id").alias("component_id"), F.min("rep").alias("least"))
    ids = ids.join(firsts, "comp").select("key", "comp", "component_id", "least")
    documents = rows.groupBy("_id", "_text").agg(F.first("key").alias("key"), F.first("n").alias("n"), F.count("*").alias("first_rows"))
    first = F.col("key").isNull() | (F.col("_id").eqNullSafe(F.col("least._id")) & (F.col("_text") == F.col("least._text")))
    judged = documents.join(ids, "key", "left").select(
        F.col("_id").alias("_j"), F.col("_text").alias("_t"), "key", "n", "comp", "component_id", first.alias("first"), "first_rows")
    out = docs.select(F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"), *own).join(
        judged, F.col("_id").eqNullSafe(F.col("_j")) & (F.col("_text") == F.col("_t")))
    component = F.when(F.col("key").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    return out.select("doc", F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.col("_id").eqNullSafe(component).alias("kept"), F.col("comp").alias("component"), "first", "first_rows")


def _candidate_sets(docs: DataFrame, text: str, doc_id: str, classes: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """Full shingle sets of the classes that share a bucket, one row for each class."""
    wanted = (classes.join(members.select("key").distinct(), "key", "left_semi")
              .select("key", F.col("rep._id").alias("_id"), F.col("rep._text").alias("_text")))
    texts = docs.select(docs[doc_id].alias("_i"), docs[text].alias("_body"), F.xxhash64(docs[text]).alias("_t"))
    found = texts.join(wanted, (F.col("_t") == F.col("_text")) & F.col("_i").eqNullSafe(F.col("_id")))
    sets = found.select("key", _set_bytes(words)("_body").alias("shingles"))
    return write_run_table(sets.dropDuplicates(["key"]), "shingle_sets")
