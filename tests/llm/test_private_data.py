import random
import re
import time

from rarecast.llm.private_data import BASE_KINDS, find_private_data, span_list

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else None,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def expected(text):
    kinds = list(PATTERNS)
    found = [(m.start(), kinds.index(kind), m.end(), kind) for kind in kinds for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_spans_match_the_plain_patterns(spark):
    # all of these are made up for the test; the card numbers are the usual test numbers
    parts = ["ann@example.org", "a.b+c@mail.example.co.uk.", "x@@y.z", "@a.b", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "010.1.2.003", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "378282246310005 ", "5555555555554444", "+49 (30) 1234-5678", "+1 555", "+1..22-33 44 55 66 7", "++44 20 7946 0958",
             "é🙂", " ", "-", ".", "1", "0 ", "word", "\n", "@", "+"]
    rng = random.Random(9)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 9))) for _ in range(500)] + [None, "", "7" * 20_000, "a" * 20_000, "+1" + " " * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    base = {kind.name for kind in BASE_KINDS}
    for r in find_private_data(docs).collect():
        got = [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] in base]
        assert got == expected(texts[r["doc"]["doc_id"]]), texts[r["doc"]["doc_id"]][:200]


def test_checksums_and_context_decide_on_added_spans(spark):
    texts = ["IBAN: GB82 WEST 1234 5698 7654 32", "IBAN: GB83 WEST 1234 5698 7654 32", "call 555-010-1234 now", "order 555-010-1234 now",
             'token = "24be64439e3e49cf46b2d7c90f36"', "the token 24be64439e3e49cf46b2d7c90f36", "key: aaaaaaaaaaaaaaaaaaaaaaaa"]  # made up
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r[0]: r[1] for r in find_private_data(docs).select("doc.doc_id", span_list("spans")).collect()}
    assert rows[0] == "iban:6:33" and "iban" not in rows[1] and rows[2] == "local_phone:5:17" and rows[3] == ""
    assert rows[4] == "secret:9:37" and rows[5] == rows[6] == ""
    assert find_private_data(docs.limit(0)).collect() == []


def test_time_grows_with_the_number_of_spans(spark):
    def seconds(n):
        text = spark.createDataFrame([("10.0.0.1 " * n,)], "text string")
        begin = time.perf_counter()
        spans = find_private_data(text).first()["spans"]
        assert len(spans) == n and spans[-1]["start"] == 9 * (n - 1)
        return time.perf_counter() - begin

    seconds(100)
    assert seconds(80_000) < 6 * seconds(20_000) + 1
