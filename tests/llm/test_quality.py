import random
import re

import numpy as np

from rarecast.llm.quality import _deal, mcd, quality_verdicts

WORD = r"[^\x20\x09-\x0D]+"


def expected(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_measures_and_fixed_rules(spark):
    rng = random.Random(10)
    texts = ["".join(rng.choice(("a ", "b ", "é🙂 ", "#x\n", "a b c\n", "\t", "<p> ", "Word, ")) for _ in range(rng.randint(0, 120))) for _ in range(60)]
    texts += [None, "", " \n\v\f\r", "w" * 100_000, "same line here\n" * 60]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, kept int")
    rows = quality_verdicts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        m, want = r["measures"], expected(texts[r["doc"]["doc_id"]])
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r["base_failed"] and r["kept"])
    assert quality_verdicts(docs.limit(0)).collect() == []


def test_junk_is_an_outlier_and_prose_is_not(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    prose = [" ".join(rng.choice(vocabulary) + rng.choice(("", "", "", ",", ".")) for _ in range(120)) for _ in range(400)]
    junk = [" ".join(rng.choice(vocabulary) + "$$$%%%" for _ in range(120)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(prose + junk)], "doc_id long, text string, lang string, source string")
    kept = {r["doc"]["doc_id"] for r in quality_verdicts(docs).collect() if r["kept"]}
    assert kept == set(range(len(prose)))


def prose(rng, n):
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    return [" ".join(rng.choice(vocabulary) + rng.choice(("", "", "", ",", ".")) for _ in range(60)) for _ in range(n)]


def test_small_groups_are_judged_by_all_texts_of_their_language_or_table(spark):
    texts = prose(random.Random(13), 4600)
    odd = " ".join(f"w{i}$$$%%%" for i in range(60))
    rows = [(t, "en", "large") for t in texts[:4500]] + [(t, "en", "rare") for t in texts[4500:4503]] + [(texts[4503], None, "large")]
    rows += [(odd, "en", "rare")] * 5 + [(odd, "xx", "rare")] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    judged = quality_verdicts(docs).collect()
    assert len(judged) == len(rows) and all(r["distance"] is not None for r in judged)
    assert all(r["kept"] == (r["doc"]["text"] != odd) for r in judged)


def test_copies_are_spread_over_all_cells(spark):
    texts = prose(random.Random(14), 21)
    rows = [(texts[0],)] * 30_000 + [(t,) for t in texts[1:]]
    docs = spark.createDataFrame(rows, "text string").selectExpr("text", "'en' lang", "'s' source")
    judged = quality_verdicts(docs)
    assert judged.filter("distance is not null").count() == len(rows)
    vectors = spark.createDataFrame([("en", "s", 1.0, 1.0, 1.0, 30_000, "g", 30_020)] + [("en", "s", float(i), 0.0, 0.0, 1, "g", 30_020) for i in range(20)],
                                    "_lang string, _source string, v0 double, v1 double, v2 double, n long, grp string, n_grp long")
    cells = _deal(vectors).groupBy("cell").sum("copies").collect()
    assert sum(r[1] for r in cells) == 30_020 and len(cells) == 16 and all(1800 < r[1] < 2000 for r in cells)


def test_mcd_ignores_a_third_of_outliers():
    rng = np.random.default_rng(12)
    x = np.concatenate((rng.normal(size=(600, 3)), rng.normal(20, 1, (300, 3))))
    centre, scatter = mcd(x)
    # a third of outliers moves the median distance, by which the scatter is scaled, to 1.7 times its value
    assert np.abs(centre).max() < 0.3 and scatter.diagonal().max() < 2.5 < 80 < x.var(0).min()
