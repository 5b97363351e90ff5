"""Removal of passages that repeat anywhere in the corpus, by suffix sorting.

Every byte covered by a string of ``LEAST_BYTES`` bytes that also starts
somewhere else goes, wherever the other one is.  Suffixes are ordered in two
ways: multikey quicksort over 8-byte keys to a shallow depth, then a blind trie
for each group that still agrees.  Equal neighbours are repeated strings.

Most suffixes never need sorting.  Each string has an anchor, the place in it
with the least hash of a short run of bytes, so equal strings have equal anchors
at equal places.  The strings of one anchor follow each other and form a context:

1. Anchors seen once can't belong to a repeated string; they are dropped.
2. A context that occurs again whole is repeated throughout.
3. Other contexts of an anchor may agree in part.  Their bytes are fetched and
   their suffixes sorted, in cells of bounded size; strings of an anchor that
   has several cells are matched across them by their hashes.

Defined cases: a null text is empty; texts under ``LEAST_BYTES`` bytes are kept
whole; strings never cross texts, but repeat within one; repeated rows repeat
each other, so of their long texts nothing is left; cuts may fall inside of a
character, so what is kept is binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.llm.packing import pack, row_key, unpack
from rarecast.llm.words import RunHashes, mix, text_slices
from rarecast.session import write_run_table

LEAST_BYTES = 200
ANCHOR_BYTES = 24
#: Bytes that multikey quicksort compares before the tries take over.
SHALLOW_BYTES = 32
#: Contexts sorted together.
CELL_CONTEXTS = 2000

_LOW = np.uint64(2 ** 32 - 1)


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``LEAST_BYTES`` bytes in the texts of ``data``.

    Returns for every context its text, the first string's start in the text,
    the number of strings, the anchor's hash and the hash of the whole context.
    """
    sizes = np.diff(offsets)
    empty = np.empty(0, np.int64)
    if not len(sizes) or sizes.max() < LEAST_BYTES:
        return empty, empty, empty, empty, empty
    hashes = RunHashes(data)
    runs = hashes(slice(None), ANCHOR_BYTES)
    # the place in the low half breaks ties in favour of the first
    ranked = (runs & ~_LOW) | np.arange(len(runs), dtype=np.uint64)
    width = LEAST_BYTES - ANCHOR_BYTES + 1
    blocks = np.concatenate((ranked, np.full(-len(ranked) % width, 2 ** 64 - 1, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    last = len(data) - LEAST_BYTES + 1
    anchors = (np.minimum(behind[:last], ahead[width - 1:width - 1 + last]) & _LOW).astype(np.int64)
    texts = np.repeat(np.arange(len(sizes)), np.maximum(sizes - LEAST_BYTES + 1, 0))
    starts = np.arange(len(texts)) + (offsets[:-1] - np.concatenate(([0], np.cumsum(np.maximum(sizes - LEAST_BYTES + 1, 0))[:-1])))[texts]
    anchors = anchors[starts]
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    start, count, texts = starts[new], np.diff(new, append=len(anchors)), texts[new]
    whole = hashes(start, count + LEAST_BYTES - 1) + (anchors[new] - start).astype(np.uint64)
    return texts, start - offsets[texts], count, runs[anchors[new]].view(np.int64), mix(whole).view(np.int64)


_CONTEXTS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("count", T.IntegerType()),
                                      T.StructField("anchor", T.LongType()), T.StructField("whole", T.LongType())]))


@F.arrow_udf(_CONTEXTS)
def _contexts(column: pa.Array) -> pa.Array:
    lists = []
    for _, data, offsets in text_slices(column):
        texts, start, count, anchor, whole = contexts(data, offsets)
        values = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(count, pa.int32()), pa.array(anchor), pa.array(whole)],
                                            ["start", "count", "anchor", "whole"])
        lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(texts, np.arange(len(offsets))), pa.int32()), values))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.struct(
        [("start", pa.int32()), ("count", pa.int32()), ("anchor", pa.int64()), ("whole", pa.int64())])))


class BlindTrie:
    """Orders strings of equal length by their branching places; equal strings share a leaf."""

    def __init__(self, string: bytes, member: int):
        #: A leaf is (string, members), a branch (depth, children by byte).
        self.root: tuple = (string, [member])

    def add(self, string: bytes, member: int) -> None:
        node = self.root
        while isinstance(node[0], int):  # only the branching bytes are looked at
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            node[1].append(member)
            return
        differ = int.from_bytes(node[0]) ^ int.from_bytes(string)
        depth = len(string) - (differ.bit_length() + 7) // 8
        other = node[0][depth]
        parent, node = None, self.root
        while isinstance(node[0], int) and node[0] < depth:
            parent, node = node, node[1][string[node[0]]]
        leaf = (string, [member])
        if isinstance(node[0], int) and node[0] == depth:
            node[1][string[depth]] = leaf
            return
        branch = (depth, {other: node, string[depth]: leaf})
        if parent is None:
            self.root = branch
        else:
            parent[1][string[parent[0]]] = branch

    def leaves(self) -> Iterator[list[int]]:
        """Members of equal strings, in the strings' order."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node[0], int):
                stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield node[1]


def sort_suffixes(data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings of ``LEAST_BYTES`` bytes at ``starts``: their numbers, and for each the number of its class."""
    wide = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))  # places in the order that still share their group
    for depth in range(0, SHALLOW_BYTES, 8):
        keys = wide[starts[order[tied]] + depth].astype(np.uint64)
        by = np.lexsort((keys, group[tied]))
        order[tied] = order[tied][by]
        keys, own = keys[by], group[tied]
        new = np.ones(len(tied), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (own[1:] != own[:-1])
        first = np.flatnonzero(new)
        group[tied] = tied[first][np.cumsum(new) - 1]  # a group is named by its first place
        tied = tied[np.repeat(np.diff(first, append=len(tied)) > 1, np.diff(first, append=len(tied)))]
        if not len(tied):
            return order, group
    bounds = np.flatnonzero(np.diff(group[tied], prepend=-1, append=-1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        place, members = int(tied[a]), order[tied[a:b]].tolist()
        strings = [data[s:s + LEAST_BYTES] for s in starts[members].tolist()]
        trie = BlindTrie(strings[0], members[0])
        for string, member in zip(strings[1:], members[1:]):
            trie.add(string, member)
        for equal in trie.leaves():
            order[place:place + len(equal)], group[place:place + len(equal)] = equal, place
            place += len(equal)
    return order, group


def _runs(owner: np.ndarray, string: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join consecutive strings of an owner: owner, first and last string."""
    by = np.lexsort((string, owner))
    owner, string = owner[by], string[by]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (string[1:] != string[:-1] + 1)
    first = np.flatnonzero(new)
    return owner[first], string[first], string[np.append(first[1:], len(owner)) - 1] if len(owner) else string


_RUN = "part long, context long, first int, last int, hashes binary, owners binary, strings binary"


def _sort_part(rows: pa.Table) -> pa.Table:
    """Sort the suffixes of one part: runs of repeated strings, and what other cells must be asked about."""
    bodies, counts = rows["body"].to_pylist(), rows["count"].to_numpy()
    data = b"".join(bodies) + bytes(8)
    begins = np.concatenate(([0], np.cumsum([len(b) for b in bodies])[:-1]))
    owner = np.repeat(np.arange(len(counts)), counts)
    string = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[owner] + string
    order, group = sort_suffixes(data, starts)
    size = np.bincount(group, minlength=len(group))[group]
    contexts_, split = rows["context"].to_numpy(), rows["cells"].to_numpy() > 1
    repeated = order[size > 1]
    who, first, last = _runs(owner[repeated], string[repeated])
    out = [_run_table(contexts_[who], first, last)]
    one = order[(group == np.arange(len(group))) & split[owner[order]]]  # one of each class of equal strings
    if len(one):
        hashes = RunHashes(np.frombuffer(data, np.uint8))(starts[one], LEAST_BYTES)
        single = size[(group == np.arange(len(group))) & split[owner[order]]] == 1
        owners = np.where(single, contexts_[owner[one]], 0)
        parts = (hashes % np.uint64(rows["parts"][0].as_py())).astype(np.int64)
        by = np.argsort(parts, kind="stable")
        cuts = np.flatnonzero(np.diff(parts[by], prepend=-1))
        pieces = [np.split(x[by], cuts[1:]) for x in (hashes, owners, np.where(single, string[one], -1))]
        out.append(_run_table(None, None, None, parts[by][cuts], pieces))
    return pa.concat_tables(out)


def _run_table(context, first, last, parts=None, pieces=None) -> pa.Table:
    n = len(context) if parts is None else len(parts)
    columns = ([pa.nulls(n, pa.int64()), pa.array(context, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                *(pa.nulls(n, pa.binary()) for _ in range(3))] if parts is None else
               [pa.array(parts), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()),
                *(pa.array([x.tobytes() for x in piece], pa.binary()) for piece in pieces)])
    return pa.table(columns, names=["part", "context", "first", "last", "hashes", "owners", "strings"])


def _match_cells(rows: pa.Table) -> pa.Table:
    """Runs of strings that were single in their cell and occur in another one."""
    hashes, owners, strings = (np.frombuffer(b"".join(rows[c].to_pylist()), kind)
                               for c, kind in (("hashes", np.uint64), ("owners", np.int64), ("strings", np.int64)))
    _, entry, n = np.unique(hashes, return_inverse=True, return_counts=True)
    found = (n[entry] > 1) & (strings >= 0)
    who, first, last = _runs(owners[found], strings[found])
    return pa.table([pa.array(who, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["context", "first", "last"])


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _cut_out(packed: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
    return pa.array([[text[s:s + n + LEAST_BYTES - 1] for s, n in zip(start, count)]
                     for text, start, count in zip(unpack(packed), starts.to_pylist(), counts.to_pylist())], pa.list_(pa.binary()))


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]))
def _remove(packed: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept, counts = [], []
    for text, begin, end in zip(unpack(packed), starts.to_pylist(), ends.to_pylist()):
        parts, at, removed, spans = [], 0, 0, 0
        for a, b in sorted(zip(begin or (), end or ())):
            if a > at or not spans:
                parts.append(text[at:a])
                spans, at = spans + 1, a
            removed += max(0, b - at)
            at = max(at, b)
        kept.append(b"".join(parts) + text[at:])
        counts.append((len(text), removed, spans))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(3))],
                                      ["kept", "n_bytes", "n_removed", "n_spans"])


def _partial_repeats(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Repeated strings in contexts that occur once but share their anchor with others: doc, start and end."""
    shared = (found.groupBy("anchor").agg(F.count("*").alias("contexts"), F.min("n").alias("least"))
              .filter("contexts > 1 and least = 1").select("anchor", "contexts"))
    wanted = found.join(shared, "anchor").withColumn("cells", F.ceil(F.col("contexts") / CELL_CONTEXTS))
    wanted = write_run_table(wanted.withColumn("context", F.xxhash64("anchor", "whole")), "shared_anchors")
    parts = wanted.count() // CELL_CONTEXTS + 1
    lists = wanted.groupBy(F.col("at.doc").alias("doc")).agg(F.collect_list(F.struct("context", "anchor", "cells", "count", "at.start")).alias("w"))
    bodies = texts.join(lists, "doc").select(F.explode(F.arrays_zip("w", _cut_out("packed", "w.start", "w.count").alias("body"))).alias("f"))
    cell = F.pmod("context", F.col("cells"))
    bodies = (bodies.select("f.w.*", "f.body").dropDuplicates(["context"])  # repeated rows have the same contexts
              .select("context", "count", "cells", "body", F.lit(parts).cast("long").alias("parts"),
                      F.pmod(F.xxhash64("anchor", cell), F.lit(parts)).alias("part")))
    runs = write_run_table(bodies.groupBy("part").applyInArrow(_sort_part, _RUN), "repeated_strings")
    across = (runs.filter("part is not null").select("part", "hashes", "owners", "strings").groupBy("part")
              .applyInArrow(_match_cells, "context long, first int, last int"))
    runs = runs.filter("context is not null").select("context", "first", "last").union(across)
    return (runs.join(wanted.filter("n = 1").select("context", "at"), "context")
            .select("at.doc", (F.col("at.start") + F.col("first")).alias("start"),
                    (F.col("at.start") + F.col("last") + LEAST_BYTES).alias("end")))


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """Cut every repeated passage out of every text.

    Returns the columns named in ``carry`` (default: all) inside a struct
    ``doc``, the remaining bytes ``kept``, ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of removed runs.
    """
    carry = docs.columns if carry is None else carry
    key = row_key(docs[doc_id], docs[text])
    anchors = write_run_table(docs.select(key.alias("doc"), _contexts(docs[text]).alias("c")), "text_anchors")
    anchors = anchors.select("doc", F.inline("c"))
    again = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    anchors = write_run_table(anchors.join(again, "anchor"), "repeated_anchors")
    found = write_run_table(anchors.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.first("count").alias("count"), F.min(F.struct("doc", "start")).alias("at")), "text_contexts")

    whole = anchors.join(found.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        "doc", "start", (F.col("start") + F.col("count") + LEAST_BYTES - 1).alias("end"))
    packed = pack(docs[text])
    part = _partial_repeats(found, docs.select(key.alias("doc"), packed.alias("packed")))
    spans = whole.union(part).groupBy(F.col("doc").alias("_key")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"), key.alias("_key"), packed.alias("packed"))
    return rows.join(spans, "_key", "left").select("doc", _remove("packed", "spans.start", "spans.end").alias("_r")).select("doc", "_r.*")
