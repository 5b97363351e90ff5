"""Quality rules by robust multivariate outlier detection.

Every text is reduced to a vector of transformed statistics.  For each
language and source the minimum covariance determinant (MCD) method estimates
where ordinary texts lie, and a text whose Mahalanobis distance from there is
too large is rejected.  Two fixed rules come first: texts of under 50 words,
and texts more than half of whose words lie in repeated three-word windows.

The estimate covers all rows and is never made in one task: a group is dealt
into cells of about ``CELL_ROWS`` texts, with texts of equal vectors spread
evenly over them, MCD runs in each cell, the cell estimates are averaged, and the usual reweighting step takes mean and
covariance of all the group's texts that lie close to that average.

Defined cases: a null or empty text has no words and fails the first rule; a
null language or source forms a group of its own; groups of under
``LEAST_GROUP`` texts are judged by their language as a whole and, failing
that, by the whole table; with fewer texts than that only the fixed rules
hold.  Repeated rows are judged alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarecast.llm.text import text_measures
from rarecast.session import write_run_table

#: Robust distance beyond which a text is an outlier.  Averages over short texts spread far wider than a
#: normal distribution would have it, so the bound is generous.
MAX_DISTANCE = 10.0
LEAST_WORDS = 50
CELL_ROWS = 2000
LEAST_GROUP = 100
#: Least standard deviation of each vector component, so that a constant one has an inverse.
LEAST_SPREAD = (0.03, 0.1, 0.2)
#: 50 % and 97.5 % points of the chi-square distribution with three degrees of freedom.
CHI2_MEDIAN, CHI2_NEAR = 2.366, 9.348

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
VECTOR = ("v0", "v1", "v2")
_PAIRS = [(i, j) for i in range(3) for j in range(i, 3)]


def measure_texts(texts: pa.Array) -> pa.Array:
    rows = np.array([text_measures(text.as_py() or b"") for text in texts.cast(pa.binary())], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(MEASURES))], list(MEASURES))


_measure = F.arrow_udf(measure_texts, T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))


def base_failed(m: str) -> Column:
    """The fixed rules, over the measures struct named ``m``."""
    return (F.col(f"{m}.n_words") < LEAST_WORDS) | (100 * F.col(f"{m}.n_repeat_words") > 50 * F.col(f"{m}.n_words"))


def vector(m: str) -> list[Column]:
    """Mean word length, punctuation per word and symbols per word, on log scales."""
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1))
    return [F.log((F.col(f"{m}.word_chars") + 1) / words).alias("v0"),
            F.log((F.col(f"{m}.n_marks") + 1) / words).alias("v1"),
            F.log1p(20 * F.col(f"{m}.n_symbols") / words).alias("v2")]


def mcd(x: np.ndarray, starts: int = 10, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Minimum covariance determinant of the rows of ``x``: centre and scatter.

    Concentration steps from random starts: fit, keep the nearest 60 % of the
    rows, fit again, until the determinant no longer falls.
    """
    rng = np.random.default_rng(seed)
    floor = np.diag(np.square(LEAST_SPREAD))
    keep = max(x.shape[1] + 1, int(0.6 * len(x)))
    best = (np.inf, None, None)
    for start in range(starts):
        if start:
            chosen = rng.choice(len(x), x.shape[1] + 1, replace=False)
        else:
            chosen = np.argsort(np.abs(x - np.median(x, 0)).sum(1), kind="stable")[:keep]
        last = np.inf
        for step in range(30):
            centre = x[chosen].mean(0)
            scatter = np.cov(x[chosen].T, bias=True) + floor
            det = np.linalg.det(scatter)
            off = x - centre
            distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(scatter), off)
            chosen = np.argsort(distance, kind="stable")[:keep]
            if step and det >= last * (1 - 1e-9):
                break
            last = det if step else np.inf  # the first fit may rest on fewer rows than the later ones
        if det < best[0]:
            best = (det, centre, scatter * max(1.0, np.median(distance) / CHI2_MEDIAN))
    return best[1], best[2]


def _cell_estimate(cell: pd.DataFrame) -> pd.DataFrame:
    centre, scatter = mcd(np.repeat(cell[list(VECTOR)].to_numpy(), cell["copies"], axis=0))
    return pd.DataFrame([[cell["grp"].iloc[0], *centre, *(scatter[i, j] for i, j in _PAIRS)]],
                        columns=["grp", *_names("c", "s")])


def _names(centre: str, scatter: str) -> list[str]:
    return [f"{centre}{i}" for i in range(3)] + [f"{scatter}{i}{j}" for i, j in _PAIRS]


def squared_distance(centre: str, scatter: str) -> Column:
    """Squared Mahalanobis distance of the vector columns, by the adjugate of the 3 x 3 scatter matrix."""
    s = {(i, j): F.col(f"{scatter}{min(i, j)}{max(i, j)}") for i in range(3) for j in range(3)}
    d = [F.col(f"v{i}") - F.col(f"{centre}{i}") for i in range(3)]

    def cofactor(i: int, j: int) -> Column:
        a, b = [k for k in range(3) if k != i]
        p, q = [k for k in range(3) if k != j]
        return (s[a, p] * s[b, q] - s[a, q] * s[b, p]) * (-1) ** (i + j)

    det = sum(s[0, j] * cofactor(0, j) for j in range(3))
    return sum(d[i] * d[j] * cofactor(i, j) for i in range(3) for j in range(3)) / det


def _levels() -> list[Column]:
    """Names of the groups a row belongs to: its language and source, its language, the whole table."""
    return [F.to_json(F.struct(F.lit(k).alias("k"), *c)) for k, c in ((2, ("_lang", "_source")), (1, ("_lang",)), (0, ()))]


def _count_vectors(measured: DataFrame) -> DataFrame:
    """The distinct vectors of each language and source among texts that pass the fixed rules, with their number ``n``."""
    return (measured.filter(~base_failed("_m")).select("_lang", "_source", *vector("_m"))
            .groupBy("_lang", "_source", *VECTOR).agg(F.count("*").alias("n")))


def _group_names(vectors: DataFrame) -> DataFrame:
    """For each language and source the group that judges it (``grp``) and that group's size."""
    counts = vectors.groupBy("_lang", "_source").agg(F.sum("n").alias("n"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_all"))
    counts = counts.withColumn("n_lang", F.sum("n").over(Window.partitionBy("_lang")))
    own, lang, whole = _levels()
    return counts.crossJoin(F.broadcast(total)).select(  # one row
        "_lang", "_source",
        F.when(F.col("n") >= LEAST_GROUP, own).when(F.col("n_lang") >= LEAST_GROUP, lang)
        .when(F.col("n_all") >= LEAST_GROUP, whole).alias("grp"),
        F.when(F.col("n") >= LEAST_GROUP, F.col("n")).when(F.col("n_lang") >= LEAST_GROUP, F.col("n_lang"))
        .otherwise(F.col("n_all")).alias("n_grp"))


def _members(groups: DataFrame) -> DataFrame:
    """For each language and source every judging group that its rows are part of, whichever judges them."""
    judging = groups.filter("grp is not null").select("grp", "n_grp").distinct()
    return groups.select("_lang", "_source", F.explode(F.array(*_levels())).alias("grp")).join(judging, "grp")


def _deal(rows: DataFrame) -> DataFrame:
    """Deal the ``n`` texts of every vector evenly over the cells of its group: ``cell`` and the ``copies`` it gets.

    Every cell is thus a fair sample of about ``CELL_ROWS`` texts, however many of the group are alike.
    """
    cells = F.ceil(F.col("n_grp") / CELL_ROWS)
    nth = F.explode(F.sequence(F.lit(0).cast("long"), F.least("n", cells) - 1))
    return rows.withColumn("nth", nth).select(
        "grp", *VECTOR, F.pmod(F.pmod(F.xxhash64("_lang", "_source", *VECTOR), cells) + F.col("nth"), cells).alias("cell"),
        F.ceil((F.col("n") - F.col("nth")) / cells).alias("copies"))


def _fit(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """Reweighted MCD estimate of every group: ``grp``, centre ``m*`` and scatter ``t*``."""
    rows = _with_group(vectors, _members(groups)).filter(F.col("grp").isNotNull())
    schema = "grp string, " + ", ".join(f"{c} double" for c in _names("c", "s"))
    raw = (_deal(rows).groupBy("grp", "cell").applyInPandas(_cell_estimate, schema)
           .groupBy("grp").agg(*(F.avg(c).alias(c) for c in _names("c", "s"))))
    near = rows.join(raw, "grp").filter(squared_distance("c", "s") <= CHI2_NEAR)
    off = [F.col(f"v{i}") - F.col(f"c{i}") for i in range(3)]  # sums around the centre lose no digits
    sums = near.groupBy("grp").agg(
        F.sum("n").alias("w"), *(F.first(f"c{i}").alias(f"c{i}") for i in range(3)),
        *(F.sum(F.col("n") * off[i]).alias(f"d{i}") for i in range(3)),
        *(F.sum(F.col("n") * off[i] * off[j]).alias(f"p{i}{j}") for i, j in _PAIRS))
    mean = [F.col(f"d{i}") / F.col("w") for i in range(3)]
    return sums.select(
        "grp", *((F.col(f"c{i}") + mean[i]).alias(f"m{i}") for i in range(3)),
        *((F.col(f"p{i}{j}") / F.col("w") - mean[i] * mean[j] + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)).alias(f"t{i}{j}")
          for i, j in _PAIRS))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    g = groups.withColumnsRenamed({"_lang": "_gl", "_source": "_gs"})
    return (rows.join(g, F.col("_lang").eqNullSafe(F.col("_gl")) & F.col("_source").eqNullSafe(F.col("_gs")), "left")
            .drop("_gl", "_gs"))


def quality_verdicts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                     carry: list[str] | None = None) -> DataFrame:
    """Measure and judge every row of ``docs``.

    Returns the columns named in ``carry`` (default: all of them) inside a
    struct ``doc``, so that no column name can clash, the measures in a struct
    ``measures``, ``base_failed``, ``distance`` (null where no estimate
    exists) and ``kept``.
    """
    carry = docs.columns if carry is None else carry
    measured = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"), docs[lang].cast("string").alias("_lang"),
        docs[source].cast("string").alias("_source"), _measure(docs[text]).alias("_m"))
    # texts are measured once; the estimates and the verdicts read this table
    measured = write_run_table(measured, "quality_measures")
    vectors = write_run_table(_count_vectors(measured), "quality_vectors")
    groups = write_run_table(_group_names(vectors), "quality_groups")
    estimates = write_run_table(groups.join(_fit(vectors, groups), "grp"), "quality_estimates")
    judged = _with_group(measured.select("*", *vector("_m")), estimates)
    distance = F.sqrt(F.greatest(squared_distance("m", "t"), F.lit(0.0)))
    return judged.select(
        "doc", F.col("_m").alias("measures"), base_failed("_m").alias("base_failed"), distance.alias("distance"),
        (~base_failed("_m") & (F.coalesce(distance, F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"))
