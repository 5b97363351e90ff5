"""Benchmark decontamination by Wu-Manber multi-pattern search.

Benchmark texts become windows of consecutive words, and every document is
searched for all windows at once.  A table says for each block of bytes how far
the search may move on without missing a window; where it may not move, the
hash of the block at a window's end selects the windows that can be there, and
comparing them with the text decides.  The search advances thousands of places
of a batch side by side, each over its own stretch of text.

Windows are dealt by length into classes of their own, as the shortest one
bounds how far a search can jump, and into portions of ``PORTION_BYTES``, so a
large benchmark is searched in several passes of bounded memory.

Words are runs of letters and digits after folding A-Z; any other ASCII
character separates them.

Defined cases: a null or empty text has no words and no hits; a benchmark text
of fewer words than a window is one window, one without words is none; a null
item id marks its words but is not listed; repeated items count once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm.words import text_slices
from rarecast.session import write_run_table

WINDOW_WORDS = 10
#: Bytes of windows that are searched for in one pass.
PORTION_BYTES = 32 << 20
#: Bytes of text that one place of the side-by-side search covers.
STRETCH = 256
SLICE_BYTES = 1 << 20
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)]] = 32
_END = 10
_MIX = np.uint64(0x9E3779B97F4A7C15)


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fold texts to words with one separator between them, and one byte 10 behind every text.

    Returns the bytes and where in them each text begins.
    """
    n_texts = len(offsets) - 1
    texts = np.repeat(np.arange(n_texts), np.diff(offsets))
    out = np.full(len(data) + n_texts, 32, np.uint8)
    out[np.arange(len(data)) + texts] = _FOLD[data]
    ends = offsets[1:] + np.arange(n_texts)
    out[ends] = _END
    keep = out != 32
    keep[1:] |= out[:-1] > 32
    at = np.cumsum(keep)[ends]
    return out[keep], np.concatenate((np.zeros(1, np.int64), at))


@dataclass
class Patterns:
    """Search tables for patterns that are all ``shortest`` bytes or longer."""

    texts: list[bytes]
    shortest: int
    block: int
    bits: int
    shift: np.ndarray
    #: Patterns in order of the hash of their last block, and where each hash begins in that order.
    order: np.ndarray
    begins: np.ndarray

    @staticmethod
    def build(texts: list[bytes]) -> Patterns:
        shortest = min(map(len, texts))
        block = max(1, min(8, shortest // 2))
        bits = max(12, min(22, (4 * len(texts) * shortest).bit_length()))
        heads = np.frombuffer(b"".join(t[:shortest].ljust(shortest + 8, b"\0") for t in texts), np.uint8)
        jump = shortest - block
        shift = np.full(1 << bits, jump + 1, np.int32)
        starts = np.arange(len(texts)) * (shortest + 8)
        for at in range(jump + 1):
            keys = _blocks(heads, starts + at, block, bits)
            shift[keys] = jump - at  # later blocks allow shorter moves, so the last write is the least
        last = _blocks(heads, starts + jump, block, bits)
        order = np.argsort(last, kind="stable")
        return Patterns(texts, shortest, block, bits, shift, order, np.searchsorted(last[order], np.arange((1 << bits) + 1)))

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of whole-word patterns: positions and pattern numbers."""
        end = len(data) - self.shortest
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        at = np.arange(0, max(end, 0), STRETCH)
        stop = np.minimum(at + STRETCH, end)
        back = self.shortest - self.block
        stands = []
        while len(at):
            key = _blocks(padded, at + back, self.block, self.bits)
            move = self.shift[key]
            hit = move == 0
            if hit.any():
                stands.append((at[hit], key[hit]))
            at = at + np.maximum(move, 1)
            on = at < stop
            if not on.all():
                at, stop = at[on], stop[on]
        if not stands:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        places, keys = (np.concatenate(x) for x in zip(*stands))
        starts_word = (places == 0) | (data[places - 1] <= 32)
        places, keys = places[starts_word], keys[starts_word]
        text, found = data.tobytes(), []
        for place, first, last in zip(places.tolist(), self.begins[keys].tolist(), self.begins[keys + 1].tolist()):
            for number in self.order[first:last].tolist():
                pattern = self.texts[number]
                if text.startswith(pattern, place) and text[place + len(pattern)] <= 32:
                    found.append((place, number))
        places, numbers = np.array(found, np.int64).reshape(-1, 2).T
        return places, numbers


def _blocks(data: np.ndarray, at: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Hashes of the ``size`` bytes at every place; 8 bytes must follow each."""
    wide = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[at]
    return (((wide << np.uint64(64 - 8 * size)) * _MIX) >> np.uint64(64 - bits)).astype(np.int64)


def build_tables(windows: list[bytes]) -> list[tuple[Patterns, np.ndarray]]:
    """Search tables by length class, each with the numbers of its windows."""
    sizes = np.array([len(w).bit_length() for w in windows])
    classes = np.minimum(sizes, 6)
    return [(Patterns.build([windows[i] for i in own]), own)
            for c in np.unique(classes) for own in [np.flatnonzero(classes == c)]]


def _search(shared):
    """A UDF that finds the shared windows in texts: words, hit ranges of words, and items."""

    @F.arrow_udf("struct<n_words:long,ranges:array<struct<begin:int,end:int>>,items:array<string>>")
    def search(texts: pa.Array) -> pa.Array:
        tables, items, lengths = shared.value
        n_words, ranges, found_items = [], [], []
        for _, data, offsets in text_slices(texts, SLICE_BYTES):
            data, begins = plain_words(data, offsets)
            is_word = data > 32
            is_word[1:] &= data[:-1] <= 32
            words = np.concatenate((np.zeros(1, np.int64), np.cumsum(is_word)))
            first_words = words[begins]
            n_words += np.diff(first_words).tolist()
            places, numbers = [], []
            for patterns, own in tables:
                at, which = patterns.find(data)
                places.append(at)
                numbers.append(own[which])
            places, numbers = np.concatenate(places or [[]]).astype(np.int64), np.concatenate(numbers or [[]]).astype(np.int64)
            rows = np.searchsorted(begins, places, "right") - 1
            own_ranges: list[list] = [[] for _ in range(len(begins) - 1)]
            own_items: list[set] = [set() for _ in range(len(begins) - 1)]
            starts = words[places] - first_words[rows]
            for k in np.lexsort((starts, rows)).tolist():
                row, begin, end = int(rows[k]), int(starts[k]), int(starts[k] + lengths[numbers[k]])
                merged = own_ranges[row]
                if merged and begin <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"begin": begin, "end": end})
                own_items[row].update(items[numbers[k]])
            ranges += own_ranges
            found_items += map(list, own_items)
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(ranges, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
             pa.array(found_items, pa.list_(pa.string()))], ["n_words", "ranges", "items"])

    return search


def benchmark_windows(benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (``words`` of them in ``window``) with the items that hold them."""
    words = F.regexp_extract_all(F.translate(benchmark[text], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                 F.lit(WORD), F.lit(0))
    items = benchmark.select(benchmark[item_id].cast("string").alias("item"), words.alias("w")).filter("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (items.select("item", "w", F.explode(starts).alias("at"))
            .select("item", F.array_join(F.slice("w", F.col("at"), F.lit(size)), " ").alias("window"),
                    F.least(F.size("w"), F.lit(size)).alias("words"))
            .groupBy("window", "words").agg(F.collect_set("item").alias("items")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", benchmark_text: str = "text",
                       item_id: str = "item_id", carry: list[str] | None = None, size: int = WINDOW_WORDS) -> DataFrame:
    """Search every text of ``docs`` for windows of ``benchmark``.

    Returns the columns named in ``carry`` (default: all) inside a struct
    ``doc``, ``n_words``, ``n_hit`` (words inside any occurrence), ``items``
    (ids of the items found, sorted as strings) and ``contaminated``.
    """
    carry = docs.columns if carry is None else carry
    spark = docs.sparkSession
    windows = write_run_table(benchmark_windows(benchmark, benchmark_text, item_id, size), "benchmark_windows")
    n_bytes = windows.agg(F.coalesce(F.sum(F.octet_length("window")), F.lit(0))).first()[0]
    portions = n_bytes // PORTION_BYTES + 1
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"), docs[text].alias("text"),
                       F.expr("array()").cast("array<struct<begin:int,end:int>>").alias("ranges"),
                       F.expr("array()").cast("array<string>").alias("items"))
    for portion in range(portions):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(portions)) == portion).collect()  # PORTION_BYTES
        shared = spark.sparkContext.broadcast((build_tables([w["window"].encode() for w in part]) if part else [],
                                               [w["items"] for w in part], [w["words"] for w in part]))
        rows = rows.withColumn("found", _search(shared)("text")).select(
            "doc", "text", F.col("found.n_words").alias("n_words"), F.concat("ranges", "found.ranges").alias("ranges"),
            F.array_union("items", "found.items").alias("items"))
        if portion < portions - 1:
            rows = write_run_table(rows, "benchmark_hits")
    hit = (F.aggregate("ranges", F.lit(0), lambda n, r: n + r["end"] - r["begin"]) if portions == 1 else
           F.size(F.array_distinct(F.flatten(F.transform("ranges", lambda r: F.sequence(r["begin"], r["end"] - 1))))))
    return rows.select("doc", "n_words", hit.cast("long").alias("n_hit"), F.array_sort("items").alias("items"),
                       (F.size("ranges") > 0).alias("contaminated"))
