"""Spelling variants: words one edit apart, each led to its commonest form.

Two words that differ by one inserted, deleted or replaced letter have letter
counts that differ by one surplus and one deficit at most.  So words are
arranged in tries by the counts of successive letter groups, and a depth-first
search over pairs of nodes spends a budget of one surplus and one deficit; only
words in leaves that it reaches together are compared letter by letter.

An edit touches two letter groups at most.  Groups form four quarters, of which
two stay untouched by any edit.  For each two quarters there is a trie that has
them as its upper levels, where no budget may be spent.  Subtrees below them are
therefore independent, and Spark deals them out by a hash of those counts, so no
task sees more than its share of the vocabulary.

Defined cases: a null or empty text has no words; words may be as long as their
text; repeated rows count as often as they occur; no words give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.llm.words import mix
from rarecast.session import write_run_table

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Letter groups; neighbours in the alphabet lie in different quarters.
N_GROUPS = 32
N_QUARTERS = 4
_GROUP = np.arange(256) * 13 % N_GROUPS
_KEPT = list(combinations(range(N_QUARTERS), 2))
#: Rows of the tries that one task holds, about, and pairs of nodes or words that are made at once.
ROWS_PER_PART = 100_000
PAIRS_AT_ONCE = 250_000


def count_words(docs: DataFrame, text: str = "text", least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """Runs of letters in all texts, A-Z in lower case, with the number ``n`` of times they occur."""
    words = docs.select(F.explode(F.regexp_extract_all(docs[f"`{text}`"], F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.count("*").alias("n"))
            .filter((F.col("n") >= least_count) & (F.length("word") >= least_chars)))


class Words:
    """Words in one row of Latin-1 bytes, with their letter-group counts."""

    def __init__(self, words: pa.Array):
        latin = [word.encode("latin-1") for word in words.to_pylist()]
        self.size = np.fromiter(map(len, latin), np.int64, len(latin))
        self.end = np.cumsum(self.size)
        self.data = np.frombuffer(b"".join(latin), np.uint8)
        owner = np.repeat(np.arange(len(latin)), self.size)
        self.counts = np.bincount(owner * N_GROUPS + _GROUP[self.data], minlength=len(latin) * N_GROUPS).reshape(-1, N_GROUPS).astype(np.int32)

    def quarters(self) -> np.ndarray:
        """A hash of each quarter of the counts."""
        weights = mix(np.arange(1, N_GROUPS + 1, dtype=np.uint64)) | np.uint64(1)
        parts = np.split(np.arange(N_GROUPS), N_QUARTERS)
        return mix(np.column_stack([self.counts[:, part].astype(np.uint64) @ weights[part] for part in parts])).view(np.int64)

    def _shared(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """Number of equal letters from the front (step 1) or the back (step -1)."""
        at_a, at_b = ((self.end - self.size)[i] if step > 0 else self.end[i] - 1 for i in (a, b))
        least = np.minimum(self.size[a], self.size[b])
        shared = np.zeros(len(a), np.int64)
        open_ = np.flatnonzero(least > 0)
        while len(open_):
            open_ = open_[self.data[at_a[open_] + step * shared[open_]] == self.data[at_b[open_] + step * shared[open_]]]
            shared[open_] += 1
            open_ = open_[shared[open_] < least[open_]]
        return shared

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each two different words differ by one letter inserted, deleted or replaced."""
        longer = np.maximum(self.size[a], self.size[b])
        near = np.abs(self.size[a] - self.size[b]) <= 1
        near[near] = (self._shared(a[near], b[near], 1) + self._shared(a[near], b[near], -1)) >= longer[near] - 1
        return near


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for ``size[0]`` numbers, then the same for the next."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)


def trie_pairs(subtree: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one subtree whose counts differ by one surplus and one deficit at most.

    Node pairs wait on a stack, deepest on top, so few of them exist at a time.
    Those that would bring forth more than ``PAIRS_AT_ONCE`` are halved first.
    """
    order = np.lexsort((*counts.T[::-1], subtree))
    subtree, counts = subtree[order], counts[order]
    # nodes of each level: where they begin among the sorted rows
    new = np.append(True, subtree[1:] != subtree[:-1])[:len(order)]
    begins = [np.append(np.flatnonzero(new), len(order))]
    for level in counts.T:
        new = new | np.append(True, level[1:] != level[:-1])[:len(order)]
        begins.append(np.append(np.flatnonzero(new), len(order)))
    children = [np.searchsorted(lower, upper) for upper, lower in zip(begins, begins[1:])]  # where each node's begin

    def cross(a: np.ndarray, b: np.ndarray, begins_a: np.ndarray, size: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """All members of ``a`` with all of ``b``; of a node with itself each two members once."""
        times = size[a] * size[b]
        pair = np.repeat(np.arange(len(a)), times)
        place = _ranges(np.zeros(len(a), np.int64), times)
        x = begins_a[a[pair]] + place // size[b[pair]]
        y = begins_a[b[pair]] + place % size[b[pair]]
        once = (a[pair] != b[pair]) | (x <= y)
        return x[once], y[once], left[pair[once]]

    roots = np.flatnonzero(np.diff(begins[0]) > 1)
    stack = [(0, roots, roots, np.full(len(roots), 3))]  # bit 1: surplus left, bit 2: deficit left
    while stack:
        level, a, b, left = stack.pop()
        rows = begins[level]
        size = np.diff(rows)
        # two single words need no further levels; nor does anything below the last one
        done = (size[a] * size[b] == 1) | (level == counts.shape[1])
        below = size if level == counts.shape[1] else np.diff(children[level])
        made = np.cumsum(np.where(done, size[a] * size[b], below[a] * below[b]))
        if len(a) > 1 and made[-1] > PAIRS_AT_ONCE:
            half = min(max(int(np.searchsorted(made, made[-1] / 2)), 1), len(a) - 1)
            stack += [(level, a[part], b[part], left[part]) for part in (slice(half), slice(half, None))]
            continue
        if done.any():
            x, y, _ = cross(a[done], b[done], rows, size, left[done])
            yield order[x[x != y]], order[y[x != y]]
        a, b, left = a[~done], b[~done], left[~done]
        if not len(a):
            continue
        x, y, left = cross(a, b, children[level], below, left)
        value = counts[begins[level + 1][:-1], level]
        more = value[x] - value[y]
        spent = np.where(more > 0, 1, np.where(more < 0, 2, 0))
        go = (np.abs(more) <= 1) & (left & spent == spent)
        x, y, left = x[go], y[go], left[go] - spent[go]
        wide = (x != y) | (np.diff(begins[level + 1])[x] > 1)
        stack.append((level + 1, x[wide], y[wide], left[wide]))


_NEAR = T.StructType([T.StructField("word", T.StringType()), T.StructField("near", T.StringType()), T.StructField("near_n", T.LongType())])


def _near_in_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the subtrees of one partition for words one edit apart, and return each pair both ways."""
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    names, n, kept, subtree = (table[c].combine_chunks() for c in ("word", "n", "kept", "subtree"))
    kept, words = kept.to_numpy(), Words(names)
    quarters = words.quarters()
    for k, pair in enumerate(_KEPT):
        mine = np.flatnonzero(kept == k)
        free = [g for g in range(N_GROUPS) if g // (N_GROUPS // N_QUARTERS) not in pair]
        for a, b in trie_pairs(subtree.to_numpy()[mine], words.counts[np.ix_(mine, free)]):
            a, b = mine[a], mine[b]
            # words that agree in more than two quarters meet in several tries; the first one counts
            same = quarters[a] == quarters[b]
            first = same[:, pair[0]] & same[:, pair[1]] & (same[:, :pair[1]].sum(axis=1) == 1)
            a, b = a[first], b[first]
            near = words.one_edit_apart(a, b)
            a, b = np.concatenate((a[near], b[near])), np.concatenate((b[near], a[near]))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), n.take(pa.array(b))], _NEAR.names)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _quarters(words: pa.Array) -> pa.Array:
    values = Words(words).quarters()
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * N_QUARTERS, pa.int32()), pa.array(values.ravel()))


def near_words(words: DataFrame) -> DataFrame:
    """Every word with every other one that is one edit away.

    ``words`` holds different words and their counts ``n``.  Returns ``word``,
    ``near`` and ``near_n``, both ways round.
    """
    tries = F.array(*(F.struct(F.lit(k).alias("kept"), F.xxhash64(F.lit(k), F.col("q")[i], F.col("q")[j]).alias("subtree"))
                      for k, (i, j) in enumerate(_KEPT)))
    placed = words.withColumn("q", _quarters("word")).select("word", "n", F.inline(tries))
    n_parts = words.count() * len(_KEPT) // ROWS_PER_PART + 1
    return placed.repartition(n_parts, "subtree").mapInArrow(_near_in_part, _NEAR)


def _follow_forms(forms: DataFrame) -> DataFrame:
    """The last word that is reached from each ``word`` over its ``form``, then that one's, and so on.

    Every pass doubles the number of steps; forms at least double in count, so few passes are needed.
    """
    steps = write_run_table(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if ahead.join(steps, "root", "left_semi").isEmpty():
            return steps
        steps = write_run_table(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling_roots")


def spelling_variants(docs: DataFrame, text: str = "text", least_chars: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """Group the words of all texts by spelling.

    Returns for every ``word`` that is long and frequent enough its count ``n``;
    ``n_near``, how many words are one edit away; ``form``, the commonest of
    these (of equals the first in code-point order) if it occurs ``ratio`` times
    as often, and its count ``form_n``, else null; and ``root``, the last word
    reached over forms.
    """
    words = write_run_table(count_words(docs, text, least_chars, least_count), "spelling_words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("b"))
    formed = (F.col("b.less") * -1) >= F.col("n") * ratio
    judged = write_run_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("b.near")).alias("form"), F.when(formed, -F.col("b.less")).alias("form_n")), "spelling_forms")
    roots = _follow_forms(judged.filter("form is not null"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
