"""Reusable column expressions.

All of these compose built-in Spark functions, so they run inside
whole-stage code generation with no Python in the per-row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text accepted as a number: optional sign, digits with an optional fraction
# (or a fraction alone), optional exponent.  Spaces, nan, inf, hex floats,
# type suffixes such as 1f and digit separators such as 1_0 are rejected.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")
_SEP = "\u0000"


def string_array_literal(values: Sequence[str]) -> Column:
    """A constant ``array<string>`` as one folded expression (not one node per element).

    Long literal arrays built element by element make plans with thousands of
    nodes that Catalyst re-walks on every analysis; a split of one string is
    folded into a single literal.
    """
    values = list(values)
    if not values:
        return F.array().cast("array<string>")
    return F.split(F.lit(_SEP.join(values)), _SEP, -1)


def double_array_literal(values: Sequence[float | None]) -> Column:
    """A constant ``array<double>`` as one folded expression; None becomes NaN.

    Read elements through :func:`nan_to_null`.
    """
    values = list(values)
    if not values:
        return F.array().cast("array<double>")
    text = ",".join("NaN" if v is None or v != v else repr(float(v)) for v in values)
    return F.split(F.lit(text), ",", -1).cast("array<double>")


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def _read_number(raw: Column) -> Column:
    """The double that ``raw`` denotes, infinite if it is too large for one, else NULL."""
    # \\z: the text ends here, while $ also allows a line break behind the number
    return F.when(raw.rlike(NUMERIC_PATTERN[:-1] + r"\z"), raw.try_cast("double"))


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(_INF), x)


def numeric_value(raw: Column) -> Column:
    """The finite double that ``raw`` denotes, else NULL."""
    return _finite(_read_number(raw))


def with_number(df: DataFrame, raw: str, name: str) -> DataFrame:
    """Add :func:`numeric_value` of the column ``raw``; each text is read once, not for the test of its size again."""
    return df.withColumn(name, _read_number(F.col(raw))).withColumn(name, _finite(F.col(name)))


def empty_string_map() -> Column:
    empty = F.array().cast("array<string>")
    return F.map_from_arrays(empty, empty)


def parse_items(text: Column) -> Column:
    """Parse ``{"k":"v",...}`` text into ``map<string,string>``.

    A printed ``null`` becomes a NULL value and unparseable text a NULL map.
    When a key repeats, the last occurrence wins; the de-duplication runs
    only on the rare maps that actually repeat a key.
    """
    raw = F.from_json(text, "map<string,string>")
    keys = F.map_keys(raw)
    has_repeat = F.size(F.array_distinct(keys)) < F.size(keys)
    start = F.struct(F.array().cast("array<string>").alias("seen"),
                     F.array().cast("array<struct<key:string,value:string>>").alias("kept"))
    # walk the entries last-to-first, keeping the first sighting of each key
    walked = F.aggregate(F.reverse(F.map_entries(raw)), start, lambda acc, e: F.when(
        F.array_contains(acc["seen"], e["key"]), acc).otherwise(F.struct(
            F.concat(acc["seen"], F.array(e["key"])).alias("seen"),
            F.concat(acc["kept"], F.array(e)).alias("kept"))))
    deduped = F.map_from_entries(F.reverse(walked["kept"]))
    return F.when(has_repeat, deduped).otherwise(raw)


def md5_mod(token: Column, modulus: int) -> Column:
    """The full 128-bit MD5 digest of ``token`` (UTF-8), as an unsigned integer, modulo ``modulus``.

    The digest's four 32-bit pieces are folded from the left with
    ``acc = (acc * 2^32 + piece) mod n``, which stays inside a long for
    ``n < 2^31``.
    """
    if not 0 < modulus < 2**31:
        raise ValueError("modulus must lie in 1 .. 2^31 - 1")
    digest = F.md5(token)
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        piece = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        acc = F.pmod(acc * F.lit(4294967296) + piece, F.lit(modulus).cast("bigint"))
    return acc


_UNIT_RESOLUTION = 1_000_000_007


def keyed_uniform(salt: str, key: Column) -> Column:
    """A reproducible value in [0, 1) from a salt and a key column.

    Depends only on the key text and the salt, never on partitioning, order
    or other rows, so samples and splits survive reruns and repartitioning.
    Different salts give independent draws.
    """
    token = F.concat(F.lit(salt + ":"), key.cast("string"))
    return md5_mod(token, _UNIT_RESOLUTION).cast("double") / F.lit(float(_UNIT_RESOLUTION))


def keyed_bucket(salt: str, key: Column, n_buckets: int = 100) -> Column:
    """A reproducible integer bucket in 1..n_buckets from a salt and a key."""
    token = F.concat(F.lit(salt + ":"), key.cast("string"))
    return (md5_mod(token, n_buckets) + F.lit(1)).cast("int")


def map_fingerprint(items: Column) -> Column:
    """Order-insensitive 64-bit fingerprint of a map (NULL map hashes apart from empty)."""
    per_entry = F.transform(F.map_entries(items), lambda e: F.xxhash64(e["key"], e["value"]))
    folded = F.aggregate(per_entry, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x))
    return F.when(items.isNull(), F.lit(-1).cast("bigint")).otherwise(
        F.xxhash64(F.size(items), folded))


def sorted_entries(items: Column) -> Column:
    """Map entries sorted by key: a comparable, hashable canonical form of a map."""
    return F.array_sort(F.map_entries(items))


def aligned_values(items: Column, keys: Sequence[str]) -> Column:
    """Values of ``items`` at ``keys`` (sorted ascending), NULL where absent.

    Built as one sort of the map's entries instead of one linear map lookup
    per key: entries outside the list are dropped (a hash-set membership
    test), missing keys are added with NULL values, and the entries are
    sorted.  Cost is O(n log n) per row, not O(n * keys).  No lambda refers
    to anything but its own arguments, so nothing is re-evaluated per
    element, and none compares entries.  ``keys`` must be sorted and unique.
    """
    keys = list(keys)
    if keys != sorted(set(keys)):
        raise ValueError("keys must be sorted and unique")
    safe = F.coalesce(items, empty_string_map())
    listed = F.filter(F.map_entries(safe), lambda e: e["key"].isin(keys)) if keys else F.map_entries(empty_string_map())
    missing = F.transform(F.array_except(string_array_literal(keys), F.map_keys(safe)),
                          lambda k: F.struct(k.alias("key"), F.lit(None).cast("string").alias("value")))
    return F.sort_array(F.concat(listed, missing))["value"]


def aligned_numbers(items: Column, keys: Sequence[str]) -> Column:
    """Numeric values of ``items`` at sorted ``keys``; absent, NULL or unreadable give NULL."""
    return F.transform(F.transform(aligned_values(items, keys), _read_number), _finite)


def clamp(col: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def clamped_probability(margin: Column, bound: float = 20.0) -> Column:
    """Logistic probability of a margin clamped to [-bound, bound]."""
    return sigmoid(clamp(margin, -bound, bound))


def log_loss(p: Column, y: Column, eps: float = 1e-11) -> Column:
    """Per-row logistic loss; ``p`` moves inward by ``eps`` only when exactly 0 or 1."""
    q = F.when(p == 0.0, F.lit(eps)).when(p == 1.0, F.lit(1.0 - eps)).otherwise(p)
    yd = y.cast("double")
    return -yd * F.log(q) - (F.lit(1.0) - yd) * F.log(F.lit(1.0) - q)


def array_median(values: Column) -> Column:
    """Median of the non-NULL elements (mean of the middle pair for an even count)."""
    s = F.sort_array(F.array_compact(values))
    n = F.size(s)
    # without elements both places lie outside and give NULL; no condition, so the array is sorted once
    return (F.get(s, F.floor((n - 1) / 2).cast("int")) + F.get(s, F.floor(n / 2).cast("int"))) / 2.0
