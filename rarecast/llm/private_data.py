"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Everything is column expressions.  A pattern's matches come from
``regexp_extract_all`` and the text between them from ``split``; their running
lengths give the position of every match in code points.  Patterns are
possessive and anchored to the start of a run, so that long runs of digits or
letters take linear time.

Spans of e-mail addresses, IP addresses, payment cards (Luhn) and phone
numbers with a country code always count.  Three more kinds are added by score:
bank account numbers (IBAN, mod-97), and phone numbers without a country code
and secrets such as access tokens, which need a telling word shortly before them.

Defined cases: a null or empty text has no spans; repeated rows give equal
results; spans of different kinds may overlap, those of one kind do not.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least score of an added span, and what a telling word in the ``CONTEXT_CHARS`` before it is worth.
LEAST_SCORE, CONTEXT_BONUS, CONTEXT_CHARS = 0.5, 0.3, 40
PHONE_WORDS = r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|anruf|t[ée]l[ée]phone|appel|tel[ée]fono|m[óo]vil)"
BANK_WORDS = r"(?i)\b(?:iban|account|bank|konto|compte|banque|cuenta|banco)"

#: A name that a secret is assigned to, up to the secret itself.
SECRET_NAMES = r"(?i)(?:token|secret|passw(?:or)?d|key|credentials?)[\"']?\s*+[:=]\s*+[\"']?\z"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits pass the Luhn check: every second digit from the right counts double."""
    places = F.sequence(F.lit(1), F.length(number))

    def value(i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1))
        # twice each digit, with the digits of the product added up
        return F.when(i % 2 == 1, digit).otherwise(F.translate(digit, "0123456789", "0246813579")).cast("int")

    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN's check digits are right: moved to the end, letters as 10 to 35, the rest by 97 is 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    #: A character class that every match holds: texts without one are not searched.
    needs: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str | None = None


def _length_between(number: Column, least: int, most: int) -> Column:
    return F.length(number).between(least, most)


BASE_KINDS = (
    # the local part starts where a run of its characters starts, or where the match before ended
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda m: m.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
                           r"(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$")),
    # shorter runs can't hold a card number and are passed over by the pattern
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+", "0",
         lambda m: _length_between(digits(m), 14, 19) & luhn(digits(m))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", lambda m: _length_between(digits(m), 10, 15)),
)
ADDED_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "0",
         mod97, 0.6, BANK_WORDS),
    Kind("local_phone", r"(?<![0-9+.-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])", "0",
         lambda m: F.lit(True), 0.3, PHONE_WORDS),
    Kind("secret", r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+", "0", lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), 0.3, SECRET_NAMES),
)
KINDS = BASE_KINDS + ADDED_KINDS

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
#: Matches whose positions are summed up together: every step of an ``aggregate`` copies what it has gathered.
MATCHES_AT_ONCE = 100


def _matches(text: Column, kind: Kind) -> Column:
    held = text.rlike("[0-9]") if kind.needs == "0" else F.contains(text, F.lit(kind.needs))
    return F.when(held, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))


def _judged(text: Column, matches: Column, kind: Kind) -> Column:
    """Every match with its length, that of the gap before it, its score, and whether it counts."""
    def judge(gap: Column, match: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            score = score + F.when(F.right(gap, F.lit(CONTEXT_CHARS)).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        counts = F.coalesce(kind.valid(match), F.lit(False)) & (score >= LEAST_SCORE)
        return F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), score.alias("score"), counts.alias("counts"))

    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))
    return F.when(F.size(matches) > 0, F.zip_with(gaps, matches, judge))


def _part(judged: Column, i: Column) -> Column:
    return F.slice(judged, i * MATCHES_AT_ONCE + 1, F.lit(MATCHES_AT_ONCE))


def _part_lengths(judged: Column) -> Column:
    """Length of the text up to the last match of each part, from the last match of the part before."""
    parts = F.sequence(F.lit(0), F.floor((F.size(judged) - 1) / MATCHES_AT_ONCE).cast("int"))
    return F.transform(parts, lambda i: F.aggregate(_part(judged, i), F.lit(0), lambda total, m: total + m["gap"] + m["size"]))


def _spans(judged: Column, lengths: Column, kind: Kind, rank: int) -> Column:
    """Spans of the matches that count, part by part."""
    none = F.array().cast(_SPAN)

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + match["size"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), match["score"].alias("score"))
        return F.struct(end.alias("at"), F.when(match["counts"], F.concat(state["found"], F.array(span).cast(_SPAN))).otherwise(state["found"]).alias("found"))

    def part(_: Column, i: Column) -> Column:
        begin = F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda total, n: total + n)
        return F.aggregate(_part(judged, i), F.struct(begin.alias("at"), none.alias("found")), step, lambda state: state["found"])

    return F.coalesce(F.flatten(F.transform(lengths, part)), none)


def find_private_data(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Find all spans of personal data in every row of ``docs``.

    Returns the columns named in ``carry`` (default: all) inside a struct
    ``doc``, and ``spans``: start, end (exclusive), kind and score by start
    and then in the order of ``KINDS``.
    """
    carry = docs.columns if carry is None else carry
    names = [kind.name for kind in KINDS]
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in carry)).alias("doc"), F.coalesce(docs[text], F.lit("")).alias("text"))
    # columns, not nested expressions: a lambda computes an expression from outside again for every element
    rows = rows.select("doc", "text", *(_matches(F.col("text"), kind).alias(f"m_{kind.name}") for kind in KINDS))
    rows = rows.select("doc", *(_judged(F.col("text"), F.col(f"m_{kind.name}"), kind).alias(f"j_{kind.name}") for kind in KINDS))
    rows = rows.select("doc", *(f"j_{n}" for n in names), *(_part_lengths(F.col(f"j_{n}")).alias(f"l_{n}") for n in names))
    found = [_spans(F.col(f"j_{kind.name}"), F.col(f"l_{kind.name}"), kind, rank) for rank, kind in enumerate(KINDS)]
    return rows.select("doc", F.array_sort(F.concat(*found)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
