import pytest

from rarecast.plans.clicks import click_files
from rarecast.sources.files import read_lines
from rarecast.sources.text import parse_libsvm, read_positional

FILES = {"b.txt": "one\n\ntwo\r\n" + "x" * 5000 + "\nlast without end", "a.txt": "\n" * 40 + "ende é\n", "c.txt": "".join(f"{i}\n" for i in range(3000)), "empty.txt": ""}


@pytest.fixture(params=[7, 100, 128 << 20])
def piece_size(spark, request):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param if request.param > 7 else 1000)
    spark.conf.set("spark.sql.files.openCostInBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def expected(files):
    for name, text in files.items():
        lines = text.split("\n")
        for i, line in enumerate(lines if lines[-1] else lines[:-1], 1):
            yield name, i, line


def test_lines_keep_their_numbers(spark, tmp_path, piece_size):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    assert sorted(map(tuple, read_lines(spark, str(tmp_path)).collect())) == sorted(expected(FILES))
    more = {"0-new.txt": "first\n" * 500}
    (tmp_path / "0-new.txt").write_text(more["0-new.txt"])
    assert sorted(map(tuple, read_lines(spark, str(tmp_path)).collect())) == sorted([*expected(FILES), *expected(more)])


def test_no_text_is_shuffled(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1\n2\n")
    plan = read_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_formats_are_parsed_from_files(spark, tmp_path):
    fields = ",".join("abc"[i % 3] * (i % 4) for i in range(39))
    (tmp_path / "clicks").mkdir()
    (tmp_path / "clicks" / "day.txt").write_text(f"0,{fields}\nbad\n1\t{fields.replace(',', chr(9))}\n2,{fields}\n")
    rows = click_files(spark, str(tmp_path / "clicks")).orderBy("line_no").collect()
    assert [(r["file"], r["line_no"], r["label"]) for r in rows] == [("day.txt", 1, 0), ("day.txt", 3, 1)]
    assert all(",".join(r["features"]) == fields for r in rows)

    (tmp_path / "points.txt").write_text("1 1:5 3:2\n0\n")
    points = parse_libsvm(read_lines(spark, str(tmp_path / "points.txt")), "line_no").orderBy("line_no").collect()
    assert [tuple(r) for r in points] == [(1, 1.0, [0, 2], [5.0, 2.0], 3), (2, 0.0, [], [], 3)]

    (tmp_path / "extract.txt").write_text("s1\tPASS\t\nshort\n")
    good, short = read_positional(read_lines(spark, str(tmp_path / "extract.txt")), {0: "serial", 2: "end"}, 3, keep=("line_no",))
    assert [tuple(r) for r in good.collect()] == [(1, "s1", "")]
    assert [tuple(r) for r in short.collect()] == [(2, "short", 1)]
