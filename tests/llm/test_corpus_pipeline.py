import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, apply_quality_rules, drop_benchmark_leaks, drop_near_duplicates, mix_by_weight, remove_repeated_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, doc string, text_ string"


def sentence(rng, n=12):
    return " ".join("".join(rng.choice("abdeghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n)) + "."


def texts(seed, n, lines=6):
    rng = random.Random(seed)
    return ["\n".join(sentence(rng) for _ in range(lines)) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with a benchmark of one passage."""
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([("b1", "one two three four five six seven eight nine ten eleven twelve"), (None, None)],
                          "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def table(spark, values, **columns):
    return spark.createDataFrame([(i, text, columns.get("lang", "en"), "web", len(text or ""), 7, "d", "t") for i, text in enumerate(values)], SCHEMA)


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())


def test_quality_rules_drop_short_and_repetitive_texts(spark, folder):
    docs = table(spark, [*texts(1, 40), "too short", None, "again and " * 80])
    kept = apply_quality_rules(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == list(range(40))


def test_repeated_lines_go_and_empty_documents_with_them(spark, folder):
    first, second = texts(2, 2)
    shared = first.split("\n")[0]
    docs = table(spark, [first, f"{shared}\n{second}", shared, None, ""])
    rows = {r["doc_id"]: r for r in remove_repeated_lines(spark, docs, folder).collect()}
    assert rows[0]["text"] == first and rows[1]["text"] == second and rows[1]["n_chars"] == len(second)
    assert 2 not in rows and rows[0].asDict().keys() == set(docs.columns)


def test_one_document_of_each_near_duplicate_group_stays(spark, folder):
    a, b = texts(3, 2, lines=12)
    docs = table(spark, [a, b, a, a.replace("\n", " ") + " end", None, b]).union(table(spark, [a]))
    kept = drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [0, 1, 4]


def test_benchmark_passages_are_dropped(spark, folder):
    a, b = texts(4, 2)
    docs = table(spark, [a, f"{b} Two three FOUR five, six seven eight nine ten eleven {b}", None])
    kept = drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [0, 2]


def test_mix_replaces_a_column_named_copies(spark, folder):
    mixed = mix_by_weight(spark, table(spark, texts(5, 30)), folder)
    assert sorted(mixed.columns) == sorted(c.split()[0] for c in SCHEMA.split(", "))
    assert {r["copies"] for r in mixed.collect()} <= {1, 2}


def test_whole_pipeline_with_clashing_names_nulls_and_no_rows(spark, folder, tmp_path):
    from shutil import copytree
    for name, docs in (("some", table(spark, [*texts(6, 60), *texts(6, 2), None, ""]).union(table(spark, [None], lang=None))), ("none", table(spark, []))):
        root = tmp_path / name
        copytree(folder, root)
        docs.write.parquet(f"{root}/documents.parquet")
        out = corpus_pipeline.run(spark, str(root))
        assert len(STAGES) == 5 and sorted(out.columns) == sorted(docs.columns)
        assert out.count() == (60 if name == "some" else 0)
