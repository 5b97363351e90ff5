"""Mix sources to target weights by fitting whole documents to word budgets.

Each source gets a word budget in proportion to its weight, but never more
than ``MAX_REPEATS`` times its own size; what a small source can't take is
shared out again among the others.  A budget of more than the source's size
takes every document once, and the rest of it is filled like a smaller budget:

1. Documents are counted by exact length.
2. Every length gives its share of the budget, rounded down.
3. What rounding left over is fitted by a subset sum over the remaining
   documents of each length (a bounded knapsack).
4. Which documents of a length are taken follows from a seeded hash.

So the work for a source depends on how many different lengths it has, not on
how many documents.  Documents of equal length are dealt into cells, each with
its part of the quota, so that no task ranks more than a part of a hot group.

Defined cases: a null or empty text has size 0; null sources form one source,
ranked last; an empty table gives an empty result; repeated rows are documents
of their own; a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarecast.operators.ordering import global_row_number
from rarecast.session import write_run_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE, MAX_REPEATS = 1.5, 2
SEED = 20
#: Words of a budget that are left to the subset sum.
FIT_WORDS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``.

    ``lengths`` are distinct and positive.  The sum is exact where the lengths
    allow it, and else the nearest that the last step reaches from below.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(n) * budget // total for n in counts], np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        more = min(int(counts[i] - taken[i]), max(0, left - FIT_WORDS) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # piece[s]: the piece that first reached the sum s; the sums below it need earlier pieces only
    piece = np.full(left + 1, -1, np.int32)
    piece[0] = 0
    pieces = [(0, 0)]
    for i in np.flatnonzero((counts > taken) & (lengths <= left)):
        free, size = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while free and piece[left] < 0:
            size = min(size, free)
            step = size * int(lengths[i])
            new = np.flatnonzero((piece[:left + 1 - step] >= 0) & (piece[step:] < 0)) + step
            piece[new] = len(pieces)
            pieces.append((i, size))
            free -= size
            size *= 2
    at = int(np.flatnonzero(piece >= 0)[-1])
    while at:
        i, size = pieces[piece[at]]
        taken[i] += size
        at -= size * int(lengths[i])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Quota of every length of one source."""
    rows = rows.sort_values("size")  # so that a rerun fits alike
    lengths, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
    budget, total = round(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
    once = int(budget >= total > 0)
    quota = np.zeros(len(rows), np.int64)
    some = lengths > 0
    quota[some] = fit_lengths(lengths[some], counts[some], budget - once * total)
    return pd.DataFrame({"key": rows["key"], "size": lengths, "once": once, "quota": quota,
                         "source_size": total, "target": rows["target"]})


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Word budget of every source (``key``, ``source``, ``source_size``), with weights dealt in order of the names."""
    ranked = global_row_number(sizes, [F.asc_nulls_last("source")], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = write_run_table(ranked.withColumn("weight", weight.cast("double"))
                              .withColumn("most", F.col("source_size") * float(max_repeats)), "mix_sources")
    # raise the level until the sources below their limit take exactly what the others leave
    level = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * level
        row = sources.agg(F.sum("source_size") * share, F.sum(F.when(full, F.col("most"))),
                          F.sum(F.when(~full, F.col("weight")))).first()
        if not row[2]:
            break
        higher = ((row[0] or 0.0) - (row[1] or 0.0)) / row[2]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least("most", F.col("weight") * level))


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
                carry: list[str] | None = None, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Decide how often the mix takes every row of ``docs``.

    Returns the columns named in ``carry`` (default: all) inside a struct
    ``doc``, ``size`` (words), ``source_size`` and ``target`` of the row's
    source, and ``copies``, how often the mix takes it.
    """
    carry = docs.columns if carry is None else carry
    cells = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = docs[source].cast("string")
    draw = F.xxhash64(F.lit(seed), docs[doc_id], docs[text])
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"), F.when(name.isNull(), "-").otherwise(F.concat(F.lit("+"), name)).alias("key"),
        F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"), F.pmod(draw, F.lit(cells)).alias("cell"))

    counted = write_run_table(rows.groupBy("key", "size", "cell").agg(F.count("*").alias("n")), "mix_counts")
    sizes = (counted.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
             .withColumn("source", F.when(F.col("key") != "-", F.substring("key", 2, 2 ** 31 - 1))))
    targets = source_targets(sizes, weights, share, max_repeats).select("key", "source_size", "target")
    histogram = counted.groupBy("key", "size").agg(F.sum("n").alias("n")).join(targets, "key")
    fitted = histogram.groupBy("key").applyInPandas(
        _fit_source, "key string, size long, once long, quota long, source_size long, target double")
    # the cells of a length fill its quota one after the other
    before = Window.partitionBy("key", "size").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    quotas = write_run_table(
        counted.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(fitted, ["key", "size"])
        .select("key", "size", "cell", "once", "source_size", "target", (F.col("quota") - F.col("before")).alias("quota")),
        "mix_quotas")
    within = Window.partitionBy("key", "size", "cell").orderBy("draw")
    return (rows.join(quotas, ["key", "size", "cell"]).withColumn("place", F.row_number().over(within))
            .select("doc", "size", "source_size", "target",
                    (F.col("once") + (F.col("place") <= F.col("quota")).cast("long")).alias("copies")))
