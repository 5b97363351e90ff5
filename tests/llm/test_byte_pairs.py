import base64
import os
import random

import pytest
import tiktoken

from rarecast.llm.byte_pairs import Merges, decode_ids, encode_texts, share_ranks
from rarecast.llm.token_lengths import SPLIT_PATTERN, VOCABULARY


def rank_file(tokens):
    return b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens))


def merge_one_by_one(piece, ranks):
    """Join the leftmost pair of lowest rank until no pair is known."""
    parts = [bytes([b]) for b in piece]
    while True:
        known = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not known:
            return [ranks[part] for part in parts]
        i = min(known)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


@pytest.mark.parametrize("seed", range(20))
def test_merges_equal_joining_pairs_one_by_one(seed):
    rng = random.Random(seed)
    grown = [b"a", b"b", b"c"]
    while len(grown) < 40:
        token = rng.choice(grown) + rng.choice(grown)
        if token not in grown:
            grown.append(token)
    longer = grown[3:]
    if seed % 2:  # ranks in any order: a merge can then give a pair that comes before it
        rng.shuffle(longer)
    tokens = [bytes([b]) for b in range(256)] + longer
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pieces = [bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 30))) for _ in range(200)] + [b"a" * 101, b"ab" * 50, b"xyz"]
    ids, begins = Merges(rank_file(tokens)).encode(pieces)
    got = [ids[first:last].tolist() for first, last in zip(begins, begins[1:])]
    assert got == [merge_one_by_one(piece, ranks) for piece in pieces]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_round_trip_and_ids_of_the_tokenizer_library(spark, monkeypatch):
    monkeypatch.setattr("rarecast.llm.byte_pairs.BLOCK_CHARS", 5000)
    rng = random.Random(1)
    texts = ["", None, " ", "\n\n  end ", "it's WE'LL 1234.5", "aaaaaaa" * 3000, "日本語 🙂🙃 éß", "<|endoftext|>", "same", "same"]
    texts += [" ".join(rng.choice(("the", "token", "Größe", "naïve", "x1", "...", "\t")) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    docs = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(texts)], "text string, ids long, doc string").repartition(3)
    encoded = encode_texts(docs)
    rows = encoded.select("doc.ids", encoded["ids"].alias("tokens"), decode_ids(encoded["ids"], share_ranks(docs)).alias("bytes")).collect()

    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert {r["ids"]: r["tokens"] for r in rows} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r["ids"]: bytes(r["bytes"]) for r in rows} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert encode_texts(docs.limit(0)).collect() == []
