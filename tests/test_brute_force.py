"""Jobs without exact SQL checked against straightforward Python over the same rows."""

import json
import math
import re
from collections import Counter

import pytest

from compare import duckdb_rows
from rarecast.functions.columns import NUMERIC_PATTERN
from rarecast.plans import cohorts, expected_sql, features

COHORT_ROWS_SQL = expected_sql._COHORT_CTES + """
SELECT serial_number, line, machine, model, slot, fct_test_time, test_result, items, return_label FROM cohort
"""


@pytest.fixture(params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def _last_wins(text):
    return dict(json.loads(text, object_pairs_hook=lambda pairs: list(pairs)))


def _number(raw):
    if raw is None or not re.fullmatch(NUMERIC_PATTERN.strip("^$"), raw):
        return None
    v = float(raw)
    return v if math.isfinite(v) else None


def _csv_field(v):
    v = "" if v is None else v
    return '"' + v.replace('"', '""') + '"' if re.search('[,"\r\n]', v) else v


def test_first_pass_cohorts_rows(spark, root):
    got = cohorts.first_pass_cohorts(spark, root).collect()
    _, rows = duckdb_rows(COHORT_ROWS_SQL, root)
    want = Counter(tuple(r[:7]) + (r[8], tuple(sorted(_last_wins(r[7]).items()))) for r in rows)
    have = Counter(tuple(r[:7]) + (r[8], tuple(sorted(r[7].items()))) for r in got)
    assert have == want


def test_cohort_csv_lines(spark, root):
    got = Counter((r.serial_number, r.return_label, r.csv_line)
                  for r in cohorts.cohort_csv_export(spark, root).collect())
    _, rows = duckdb_rows(COHORT_ROWS_SQL, root)
    maps = [(r[0], r[8], _last_wins(r[7])) for r in rows]
    keys = sorted({k for _, _, m in maps for k in m})
    want = Counter((s, lab, ",".join([_csv_field(m.get(k)) for k in keys] + [str(lab)])) for s, lab, m in maps)
    assert got == want


def test_feature_arrays_alignment(spark, root):
    got = Counter((r.serial_number, r.fct_test_time, r.return_label, tuple(r.features))
                  for r in features.feature_arrays(spark, root).collect())
    _, prof = duckdb_rows(expected_sql.PROFILE_ITEMS_SQL, root)
    keys = sorted(r[0] for r in prof if r[1] == "final")
    _, rows = duckdb_rows(COHORT_ROWS_SQL, root)
    want = Counter((r[0], r[5], r[8], tuple(_number(_last_wins(r[7]).get(k)) for k in keys)) for r in rows)
    assert got == want
