import os

import pytest

from rarecast.llm.token_lengths import length_histogram, length_quantile, truncated_total, with_token_count

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


def test_histogram_answers_every_limit(spark):
    texts = ["one two three", "one two three", "a", "", None, "word " * 300, "x" * 5000, "é🙂\n\n  end"]
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, n_tokens int")
    lengths = sorted(r["n"] for r in with_token_count(docs, name="n").collect())
    histogram = length_histogram(docs).cache()
    assert {r["n_tokens"]: r["n_docs"] for r in histogram.collect()} == {n: lengths.count(n) for n in set(lengths)}
    for limit in (0, 1, 2, 3, 5, lengths[-2], lengths[-1], lengths[-1] + 100):
        assert truncated_total(histogram, limit) == sum(min(n, limit) for n in lengths)
    assert length_quantile(histogram, 0.5) == lengths[len(lengths) // 2 - 1]
    assert length_quantile(histogram, 1.0) == lengths[-1]


def test_no_rows(spark):
    histogram = length_histogram(spark.createDataFrame([], "text string"))
    assert histogram.collect() == [] and truncated_total(histogram, 10) == 0 and length_quantile(histogram, 0.5) is None
