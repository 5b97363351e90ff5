"""Byte-level BPE encoding and decoding by replaying merges over a block of texts.

Texts are split into pieces, and the merges run once for all distinct pieces of
a block of documents.  An index leads from every mergeable pair of tokens to the
places where it stands.  Merges are applied in rank order, each at all of its
places together, and only the pairs beside a new token are looked up again.
Blocks have a bounded size and need nothing from each other, so texts are never
shuffled and a lost executor costs its own blocks only.

Defined cases: a null or empty text has no ids and decodes to no bytes; a piece
may be as long as its text; repeated rows come out alike; no rows give no rows;
other columns are passed on inside a struct, whatever their names.  Letters newer
than the Unicode version of a tokenizer library may be split differently there.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.llm.token_lengths import SPLIT_PATTERN, VOCABULARY

#: Characters of text whose pieces are merged together.
BLOCK_CHARS = 16_000_000
#: Rank of a pair that no merge joins.
NEVER = np.int32(2 ** 31 - 1)
_SIDE = 2 ** 31  # a pair's key is left * _SIDE + right


class Merges:
    """Tokens of a rank file, and the token that every mergeable pair gives."""

    def __init__(self, ranks: bytes):
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        ids = {token: rank for rank, token in self.tokens.items()}
        pairs = {ids[token[:cut]] * _SIDE + ids[token[cut:]]: rank for token, rank in ids.items()
                 for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids}
        self._pairs = pairs
        self._keys = np.array([*sorted(pairs), 2 ** 62], np.int64)  # the last key is above all that are looked up
        self._merged = np.array([*map(pairs.get, sorted(pairs)), NEVER], np.int32)
        self._byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; -1 stands for no token."""
        keys = left.astype(np.int64) * _SIDE + right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._merged[at], NEVER)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the offset at which each piece begins."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begins = np.concatenate(([0], np.cumsum(sizes)))
        n = int(begins[-1])
        # place n stands for "nothing": before a piece's first token and behind its last one
        token = np.append(self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(-1))
        following, previous = np.arange(1, n + 2), np.arange(-1, n)
        following[begins[1:][sizes > 0] - 1] = n
        previous[begins[:-1][sizes > 0]] = n
        following[n] = previous[n] = n
        rank = self.rank(token, token[following])

        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Add the pairs that begin at these places to the index."""
            at = at[rank[at] != NEVER]
            at = at[np.argsort(rank[at], kind="stable")]
            firsts = np.flatnonzero(np.diff(rank[at], prepend=-1)).tolist()
            for first, last in zip(firsts, [*firsts[1:], len(at)]):
                r = int(rank[at[first]])
                if r not in places:
                    places[r] = []
                    heapq.heappush(waiting, r)
                places[r].append(at[first:last])

        enter(np.arange(n))
        disordered = []
        while waiting:
            r = heapq.heappop(waiting)
            at = np.unique(np.concatenate(places.pop(r)))
            at = at[rank[at] == r]  # pairs that earlier merges broke up are gone
            if not len(at):
                continue
            chained = np.append(False, following[at[:-1]] == at[1:])
            if chained.any():  # in "aaa" only the first two are joined
                turn = np.arange(len(at))
                at = at[(turn - np.maximum.accumulate(np.where(chained, 0, turn))) % 2 == 0]
            gone = following[at]
            behind = following[gone]
            beside = at[:-1][behind[:-1] == at[1:]]  # for a moment these stand before a pair that isn't joined yet
            if len(beside):
                disordered.append(beside[self.rank(np.full(len(beside), r), token[following[following[beside]]]) < r])
            token[at], rank[gone] = r, NEVER
            following[at], previous[behind] = behind, at
            previous[n] = following[n] = n
            before = previous[at]
            touched = np.concatenate((at, before[before != n]))
            rank[touched] = self.rank(token[touched], token[following[touched]])
            disordered.append(touched[rank[touched] < r])
            enter(touched)
            token[gone] = -1

        pieces_of = np.repeat(np.arange(len(pieces)), sizes)
        left = token[:n] >= 0
        ids, counts = token[:n][left], np.bincount(pieces_of[left], minlength=len(pieces))
        offsets = np.concatenate(([0], np.cumsum(counts)))
        again = np.unique(pieces_of[np.concatenate([np.empty(0, np.int64), *disordered])]).tolist()
        if not again:
            return ids, offsets
        # a merge gave a pair of lower rank, which comes before that merge's further places in the same piece
        parts = np.split(ids, offsets[1:-1])
        for piece in again:
            parts[piece] = self.encode_stepwise(pieces[piece])
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(part) for part in parts])))

    def encode_stepwise(self, piece: bytes) -> np.ndarray:
        """Ids of one piece, merging one pair at a time: always the leftmost one of lowest rank."""
        token = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(token)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def enter(at: int) -> None:
            if 0 <= at and following[at] < n:
                left, right = token[at], token[following[at]]
                if (r := self._pairs.get(left * _SIDE + right)) is not None:
                    heapq.heappush(heap, (r, at, left, right))

        for at in range(n):
            enter(at)
        while heap:
            r, at, left, right = heapq.heappop(heap)
            gone = following[at]
            if token[at] != left or gone >= n or token[gone] != right:
                continue
            token[at], token[gone] = r, -1
            following[at] = following[gone]
            if following[at] < n:
                previous[following[at]] = at
            enter(at)
            enter(previous[at])
        return np.array([t for t in token if t >= 0], np.int32)


@lru_cache(maxsize=2)
def _merges(ranks: bytes) -> Merges:
    return Merges(ranks)


def share_ranks(docs: DataFrame, vocabulary: str | None = None) -> Broadcast:
    """Send a rank file (about 1 MB) to the executors; the default lies in the folder that TOKENIZER_DIR names."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as ranks:
        return docs.sparkSession.sparkContext.broadcast(ranks.read())


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


def _encode_block(merges: Merges, batches: list[tuple[pa.Array, list[np.ndarray]]], numbers: _Numbers) -> Iterator[pa.RecordBatch]:
    ids, begins = merges.encode([piece.encode() for piece in numbers])
    sizes = np.diff(begins)
    for doc, texts in batches:
        pieces = np.concatenate(texts)
        n = sizes[pieces]
        ends = np.cumsum(n)
        flat = ids[np.arange(n.sum()) - np.repeat(ends - n - begins[:-1][pieces], n)]
        offsets = np.append(0, ends)[np.cumsum([0, *map(len, texts)])]
        yield pa.RecordBatch.from_arrays([doc, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))],
                                         ["doc", "ids"])


def encode_texts(docs: DataFrame, text: str = "text", carry: list[str] | None = None, vocabulary: str | None = None) -> DataFrame:
    """Encode every text.

    Returns the columns named in ``carry`` (default: all) inside a struct
    ``doc`` and the token ``ids``, as an array.
    """
    ranks = share_ranks(docs, vocabulary)
    carry = docs.columns if carry is None else carry
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"), docs[f"`{text}`"].cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, split = _merges(ranks.value), regex.compile(SPLIT_PATTERN).findall
        block, numbers, chars = [], _Numbers(), 0
        for batch in batches:
            texts = []
            for value in batch.column("text"):
                value = value.as_py() or ""
                pieces = split(value)
                texts.append(np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces)))
                chars += len(value)
            if texts:
                block.append((batch.column("doc"), texts))
            if chars >= BLOCK_CHARS:
                yield from _encode_block(merges, block, numbers)
                block, numbers, chars = [], _Numbers(), 0
        if block:
            yield from _encode_block(merges, block, numbers)

    schema = T.StructType([rows.schema["doc"], T.StructField("ids", T.ArrayType(T.IntegerType(), True))])
    return rows.mapInArrow(encode, schema)


def decode_ids(ids: Column, ranks: Broadcast) -> Column:
    """Bytes that an array of token ids stands for; null for a null array."""
    @F.arrow_udf(T.BinaryType())
    def decode(column: pa.Array) -> pa.Array:
        token = _merges(ranks.value).tokens.__getitem__
        return pa.array((None if row is None else b"".join(map(token, row)) for row in column.to_pylist()), pa.binary(), size=len(column))

    return decode(ids)
