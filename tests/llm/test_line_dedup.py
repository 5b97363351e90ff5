import random

import pytest

from rarecast.llm.line_dedup import LEAST_CHARS, dedup_lines


def edits(a, b):
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(rows):
    """Cleaned texts by comparing every line with all earlier ones."""
    seen, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            if line.strip(" \t\r\v\f"):
                known = any(line == other or min(len(line), len(other)) >= LEAST_CHARS
                            and abs(len(line) - len(other)) <= 1 and edits(line, other) <= 1 for other in seen)
                seen.append(line)
                if known:
                    continue
            kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def test_matches_comparing_all_lines(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choice("abcé ") for _ in range(rng.randint(LEAST_CHARS, 60))).strip() + "xyz" for _ in range(25)]
    lines += ["short", "shirt", "a" * 30, "a" * 31, "a" * 32, "b" + "a" * 30]

    def touched(line):
        at, kind = rng.randrange(len(line)), rng.random()
        for _ in range(rng.choice((0, 1, 1, 2))):
            line = line[:at] + ("" if kind < 0.3 else rng.choice("abcé🙂")) + line[at + (kind < 0.7):]
            at = rng.randrange(len(line))
        return line

    rows = [(i, "\n".join(rng.choice(("", " ", touched(rng.choice(lines)))) for _ in range(rng.randint(1, 6)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\n"), (103, "x" * 100_000)]
    docs = spark.createDataFrame([(t, i, "clash") for i, t in rows], "text string, doc_id long, line string").repartition(3)
    got = {r["doc"]["doc_id"]: r["text"] for r in dedup_lines(docs).collect()}
    assert got == expected(rows)


@pytest.mark.parametrize("ids", ["long", "string"])
def test_null_ids_repeated_rows_and_no_rows(spark, ids):
    one = "a line that is long enough"
    docs = spark.createDataFrame([(None, one + "\nsecond"), ("1", one + "!"), ("1", one + "!")], "doc_id string, text string")
    docs = docs.withColumn("doc_id", docs["doc_id"].cast(ids))
    rows = sorted((r["text"], r["n_lines"], r["n_kept"]) for r in dedup_lines(docs).collect())
    assert rows == [(one + "!", 1, 1), (one + "!", 1, 1), ("second", 2, 1)]
    assert dedup_lines(docs.limit(0)).collect() == []


def test_no_table_of_lines_passes_through_the_driver(spark):
    docs = spark.createDataFrame([("a", "a line that is long enough\nanother line, also long enough"), ("b", "a line that was long enough")], "doc_id string, text string")
    assert "Broadcast" not in dedup_lines(docs)._jdf.queryExecution().executedPlan().toString()
