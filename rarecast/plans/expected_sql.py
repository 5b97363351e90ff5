"""Expected-result SQL (DuckDB dialect) for the queries whose result is fully determined.

Each constant computes, over the input tables registered as views under
their own names, exactly what the like-named job returns with its default
parameters.  Tests run both and compare the rows.  Queries whose rows are
open by design (a copy chosen among ties, a random draw, a fitted model) have
no constant here and are tested by invariants instead.

The keyed hash used for buckets and splits is spelled out: the full 128-bit
MD5 digest folded 32 bits at a time modulo ``n``.
"""

from __future__ import annotations

from rarecast.functions.columns import NUMERIC_PATTERN

_UNIT = 1_000_000_007


def _md5_mod(token: str, n: int) -> str:
    digest = f"md5({token})"
    acc = "0::UBIGINT"
    for i in range(4):
        piece = f"('0x' || substr({digest}, {8 * i + 1}, 8))::UBIGINT"
        acc = f"((({acc}) * 4294967296 + {piece}) % {n})"
    return acc


def _uniform(salt: str, key: str) -> str:
    return f"({_md5_mod(f"'{salt}:' || CAST({key} AS VARCHAR)", _UNIT)})::DOUBLE / {float(_UNIT)!r}"


def _numeric(raw: str) -> str:
    pattern = NUMERIC_PATTERN.strip("^$")
    return (f"CASE WHEN regexp_full_match({raw}, '{pattern}') AND isfinite(TRY_CAST({raw} AS DOUBLE)) "
            f"THEN TRY_CAST({raw} AS DOUBLE) END")


# --------------------------------------------------------------------------- scans

SCAN_ASSEMBLY_STAGE_SQL = """
SELECT DISTINCT mlb_sn, model, day FROM assembly_scans
WHERE model = 'K41' AND day BETWEEN '2026-03-02' AND '2026-12-31'
"""

SCAN_STATION_HISTORY_SQL = """
SELECT * FROM station_visits WHERE model = 'K41' AND day BETWEEN '2026-03-02' AND '2026-03-15'
"""

SCAN_REPAIRS_SQL = """
SELECT * FROM repair_records WHERE day BETWEEN '2026-03-02' AND '2026-03-29'
"""

LOAD_REPAIR_TABLE_SQL = """
SELECT serial_number, namec, check_in_code, fail_location FROM repair_records
"""

TRIAGE_REPAIRS_SQL = """
SELECT serial_number, add_date, check_in_code, fail_location, disposition, subsystem,
       CASE WHEN disposition = 'NTF' THEN 'NTF'
            WHEN disposition = 'Replaced' AND subsystem IN ('AP', 'RF') THEN subsystem
            WHEN disposition = 'Replaced' THEN 'replaced_other'
            ELSE 'unknown' END AS triage
FROM repair_records WHERE namec = 'CRB Check In'
"""

# --------------------------------------------------------------------------- return matrix

_BUCKET = f"(({_md5_mod("'bucket:42:' || serial_number", 100)}) + 1)::INTEGER"


def _matrix_ctes(fleet: bool) -> str:
    if fleet:
        runs = """runs AS (
  SELECT * FROM test_runs
  WHERE station = 'FCT' AND test_result IN ('PASS', 'Pass')
    AND serial_number IN (SELECT mlb_sn FROM assembly_scans))"""
    else:
        runs = """runs AS (
  SELECT * FROM test_runs
  WHERE model = 'K41' AND station = 'FCT' AND hour BETWEEN '2026-03-02_00' AND '2026-06-28_23'
    AND test_result IN ('PASS', 'Pass')
    AND serial_number IN (SELECT mlb_sn FROM assembly_scans
                          WHERE model = 'K41' AND day BETWEEN '2026-03-02' AND '2026-12-31'))"""
    return f"""WITH {runs},
units AS (SELECT serial_number, arg_min(items IS NULL, (test_start_time, items IS NULL)) AS items_null FROM runs GROUP BY 1),
labelled AS (
  SELECT u.serial_number, u.items_null, r.check_in_code, r.fail_location,
         CAST(r.serial_number IS NOT NULL AS INTEGER) AS y
  FROM units u LEFT JOIN repair_records r ON r.serial_number = u.serial_number),
counts AS (
  SELECT 'check_in_code' AS column_name, check_in_code AS value, count(*) AS n FROM labelled
  WHERE y = 1 AND NOT items_null AND check_in_code IS NOT NULL AND fail_location IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'fail_location', fail_location, count(*) FROM labelled
  WHERE y = 1 AND NOT items_null AND check_in_code IS NOT NULL AND fail_location IS NOT NULL GROUP BY 2),
legend AS (
  SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM counts)
  WHERE rank <= 4),
matrix AS (
  SELECT serial_number, check_in_code, fail_location, y, {_BUCKET} AS bucket,
         COALESCE(CAST(suffix(check_in_code,
           (SELECT value FROM legend WHERE column_name = 'check_in_code' AND rank = 1)) AS INTEGER), 0) AS code_1,
         (SELECT value FROM legend WHERE column_name = 'check_in_code' AND rank = 1) AS top_code
  FROM labelled)"""


_INDICATORS = ", ".join(
    f"""COALESCE(CAST(suffix({column}, (SELECT value FROM legend WHERE column_name = '{column}' AND rank = {rank}))
       AS INTEGER), 0) AS {name}_{rank}"""
    for column, name in (("check_in_code", "code"), ("fail_location", "location")) for rank in range(1, 5))

RETURN_MATRIX_WITHOUT_ITEMS_SQL = _matrix_ctes(False) + f"""
SELECT serial_number, check_in_code, fail_location, y, {_INDICATORS}, {_BUCKET} AS bucket FROM labelled
"""

RETURN_RATE_BY_AGE_SQL = """
WITH boards AS (SELECT mlb_sn, min(day) AS day FROM assembly_scans GROUP BY 1),
tickets AS (SELECT serial_number, TRY_CAST(substr(add_date, 1, 10) AS DATE) AS returned FROM repair_records),
ages AS (
  SELECT b.mlb_sn, b.day, (SELECT max(returned) FROM tickets) - TRY_CAST(b.day AS DATE) AS watched,
         min(t.returned - TRY_CAST(b.day AS DATE)) AS age
  FROM boards b LEFT JOIN tickets t ON t.serial_number = b.mlb_sn AND t.returned >= TRY_CAST(b.day AS DATE)
  GROUP BY b.mlb_sn, b.day)
SELECT substr(day, 1, 7) AS assembly_month, weeks, CAST(count(*) AS BIGINT) AS n_boards,
       CAST(count(*) FILTER (WHERE age <= 7 * weeks) AS BIGINT) AS n_returned,
       CAST(count(*) FILTER (WHERE age <= 7 * weeks) AS DOUBLE) / count(*) AS return_rate
FROM ages, (VALUES (4), (8), (12), (16)) AS w(weeks) WHERE watched >= 7 * weeks GROUP BY 1, 2
"""

GIVEN_MODEL_CURVE_SQL = _matrix_ctes(False) + f""",
terms AS (SELECT * FROM return_model_terms WHERE model_id = (SELECT max(model_id) FROM return_model_terms)),
intercept AS (SELECT COALESCE(sum(weight), 0) AS b FROM terms WHERE item = '(intercept)'),
numbered AS (SELECT row_number() OVER () AS run, * FROM runs),
entries AS (SELECT run, unnest(map_keys(items)) AS item, unnest(map_values(items)) AS raw FROM numbered),
present AS (SELECT e.run, t.term_id, {_numeric('e.raw')} AS x FROM entries e JOIN terms t USING (item)),
medians AS (SELECT run, median(x) AS mid FROM present GROUP BY run),
margins AS (
  SELECT m.run, sum(t.weight * (COALESCE(p.x, m.mid) - t.center) / CASE WHEN t.scale = 0 THEN 1 ELSE t.scale END) AS dot
  FROM medians m CROSS JOIN terms t LEFT JOIN present p ON p.run = m.run AND p.term_id = t.term_id
  WHERE t.item <> '(intercept)' GROUP BY m.run),
run_scores AS (
  SELECT serial_number, test_start_time, round(1 / (1 + exp(-(b + COALESCE(dot, 0)))), 6) AS p
  FROM numbered LEFT JOIN margins USING (run), intercept),
boards AS (SELECT serial_number, arg_min(p, (test_start_time, -p)) AS p FROM run_scores GROUP BY 1),
scored AS (SELECT p, y AS label FROM labelled JOIN boards USING (serial_number)),
c AS (SELECT p AS threshold, sum(label) AS pos, count(*) AS n FROM scored GROUP BY p),
cum AS (SELECT threshold, sum(pos) OVER w AS pos, sum(n) OVER w AS n FROM c
        WINDOW w AS (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT threshold, CAST(pos AS DOUBLE) / n AS precision, CAST(pos AS DOUBLE) / (SELECT sum(label) FROM scored) AS recall
FROM cum WHERE threshold >= (SELECT min(p) FROM scored WHERE label = 1)
UNION ALL SELECT NULL, 1.0, 0.0
"""

TOP_RETURN_SYMPTOMS_SQL = _matrix_ctes(False) + "\nSELECT * FROM legend"

SELECT_TARGET_SQL = _matrix_ctes(False) + """
SELECT serial_number, check_in_code, y, CASE WHEN top_code IS NULL THEN y ELSE code_1 END AS label FROM matrix
"""

SAMPLE_NEGATIVES_SQL = _matrix_ctes(False) + """
SELECT serial_number, y, bucket FROM matrix WHERE (y = 0 AND bucket IN (1, 2, 3, 4, 5)) OR y = 1
"""

UNDERSAMPLE_RATIO_SQL = _matrix_ctes(False) + """
SELECT serial_number, y, bucket FROM matrix WHERE y = 1 OR (y = 0 AND bucket <= 10)
"""

UNDERSAMPLE_SLICE_SQL = _matrix_ctes(False) + """
SELECT serial_number, y, bucket FROM matrix WHERE y = 1 OR (y = 0 AND bucket = 7)
"""

EVALUATION_POPULATION_SQL = _matrix_ctes(False) + """
SELECT 'all' AS mode, serial_number, y, bucket FROM matrix
UNION ALL SELECT 'validate', serial_number, y, bucket FROM matrix WHERE y = 1 OR (y = 0 AND bucket <= 1)
UNION ALL SELECT 'leftover', serial_number, y, bucket FROM matrix WHERE bucket > 1
"""

ASSIGN_BUCKETS_SQL = _matrix_ctes(False) + f"""
SELECT serial_number, {_BUCKET} AS bucket FROM units
"""

HOLDOUT_SPLIT_SQL = _matrix_ctes(True) + f"""
SELECT serial_number, y, CASE WHEN {_uniform('holdout:0', 'serial_number')} < {0.7!r} THEN 'train' ELSE 'test' END AS split
FROM matrix
"""

# --------------------------------------------------------------------------- cohorts

_COHORT_CTES = f"""WITH parts AS (SELECT string_split(line, chr(9)) AS f FROM fct_extract_lines),
parsed AS (
  SELECT f[1] AS serial_number, f[2] AS test_result, f[3] AS fct_test_time, f[4] AS version, f[5] AS line,
         f[6] AS machine, f[8] AS slot, f[9] AS items, f[11] AS model, f[12] AS station
  FROM parts WHERE len(f) >= 12),
gate AS (SELECT wip_no, count(*) AS n FROM station_visits
         WHERE station = 'GATEKEEPER-PREBURN' AND test_result IN ('First Pass', 'Retest Pass') GROUP BY 1),
fct AS (SELECT wip_no, test_time, test_result FROM station_visits WHERE station = 'FCT' AND test_result = 'First Pass'),
matched AS (
  SELECT p.serial_number, p.line, p.machine, p.model, p.slot, p.fct_test_time, fct.test_result, p.items, g.n,
         CASE WHEN json_valid(p.items) AND json_type(p.items) = 'OBJECT'
              THEN len(list_distinct(json_keys(p.items))) END AS n_items
  FROM parsed p
  JOIN fct ON fct.wip_no = p.serial_number AND fct.test_time = p.fct_test_time
  JOIN gate g ON g.wip_no = p.serial_number
  WHERE p.test_result = 'PASS'),
expanded AS (SELECT * EXCLUDE (i) FROM (SELECT *, unnest(range(n)) AS i FROM matched)),
flags AS (SELECT serial_number, max(CAST(namec = 'CRB Check In' AS INTEGER)) AS crb FROM repair_records
          WHERE serial_number IS NOT NULL GROUP BY 1),
cohort AS (
  SELECT e.*, CASE WHEN f.crb = 1 THEN 1 WHEN f.serial_number IS NULL THEN 0 END AS return_label
  FROM expanded e LEFT JOIN flags f ON f.serial_number = e.serial_number
  WHERE e.n_items = 799 AND (f.crb = 1 OR f.serial_number IS NULL))"""

COHORT_STAGE_COUNTS_SQL = _COHORT_CTES + """,
stage_rows AS (
  SELECT 'lines' AS stage, count(*) AS n FROM parts
  UNION ALL SELECT 'parsed', count(*) FROM parsed
  UNION ALL SELECT 'pass', count(*) FROM parsed WHERE test_result = 'PASS'
  UNION ALL SELECT 'fail', count(*) FROM parsed WHERE test_result = 'FAIL'
  UNION ALL SELECT 'gate_pass', COALESCE(sum(n), 0) FROM gate
  UNION ALL SELECT 'pass_and_gate', COALESCE(sum(g.n), 0) FROM parsed p JOIN gate g ON g.wip_no = p.serial_number
            WHERE p.test_result = 'PASS'
  UNION ALL SELECT 'first_pass', count(*) FROM expanded
  UNION ALL SELECT 'complete', count(*) FROM expanded WHERE n_items = 799
  UNION ALL SELECT 'returned', count(*) FROM cohort WHERE return_label = 1
  UNION ALL SELECT 'clean', count(*) FROM cohort WHERE return_label = 0)
SELECT stage, CAST(n AS BIGINT) AS n_rows FROM stage_rows
"""

PARSE_FCT_EXTRACT_SQL = """
WITH parts AS (SELECT string_split(line, chr(9)) AS f FROM fct_extract_lines)
SELECT f[1] AS serial_number, f[2] AS test_result, f[3] AS fct_test_time, f[4] AS version, f[5] AS line,
       f[6] AS machine, f[8] AS slot, f[9] AS items, f[11] AS model, f[12] AS station
FROM parts WHERE len(f) >= 12
"""

ITEM_COUNT_AUDIT_SQL = """
WITH parts AS (SELECT string_split(line, chr(9)) AS f FROM fct_extract_lines),
counted AS (
  SELECT CAST(CASE WHEN json_valid(f[9]) AND json_type(f[9]) = 'OBJECT'
                   THEN len(list_distinct(json_keys(f[9]))) END AS INTEGER) AS n_items
  FROM parts WHERE len(f) >= 12)
SELECT n_items, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(CASE WHEN n_items < 799 THEN 1 WHEN n_items IS NOT NULL THEN 0 END AS INTEGER) AS short_of_799
FROM counted GROUP BY n_items
"""

REPAIRS_IN_COHORT_SQL = _COHORT_CTES + """
SELECT serial_number, namec, add_date, check_in_code, fail_location, disposition, subsystem, day
FROM repair_records WHERE serial_number IN (SELECT serial_number FROM cohort)
"""

RETURN_DETAILS_SQL = _COHORT_CTES + """
SELECT c.serial_number, c.fct_test_time, c.return_label, r.namec, r.add_date, r.check_in_code, r.fail_location,
       r.disposition, r.subsystem
FROM cohort c JOIN repair_records r ON r.serial_number = c.serial_number
"""

BALANCED_WEIGHTS_SQL = _COHORT_CTES + """,
per_class AS (SELECT return_label, count(*) AS n_y FROM cohort GROUP BY 1),
totals AS (SELECT sum(n_y) AS n_all, count(*) AS n_classes FROM per_class)
SELECT serial_number, fct_test_time, return_label, CAST(n_all AS DOUBLE) / (n_classes * n_y) AS weight
FROM cohort JOIN per_class USING (return_label), totals
"""

_COHORT_VALUES = _COHORT_CTES + f""",
numbered AS (SELECT row_number() OVER () AS row, * FROM cohort),
entries AS (SELECT n.row, n.return_label, j.key AS item, last(j.value ->> '$' ORDER BY j.id) AS raw
            FROM numbered n, json_each(n.items) j GROUP BY ALL),
v AS (SELECT row, return_label, item, {_numeric('raw')} AS value FROM entries)"""

MEASUREMENT_RETURN_SEPARATION_SQL = _COHORT_VALUES + """,
won AS (SELECT r.item, avg(CASE WHEN r.value > c.value THEN 1.0 WHEN r.value = c.value THEN 0.5 ELSE 0.0 END) AS auc
        FROM v r JOIN v c ON c.item = r.item AND r.return_label = 1 AND c.return_label = 0
        WHERE r.value IS NOT NULL AND c.value IS NOT NULL GROUP BY r.item)
SELECT item, CAST(count(value) FILTER (WHERE return_label = 1) AS BIGINT) AS n_returned,
       CAST(count(value) FILTER (WHERE return_label = 0) AS BIGINT) AS n_clean, any_value(auc) AS auc
FROM v LEFT JOIN won USING (item) GROUP BY item
"""

BOARD_ANOMALIES_SQL = _COHORT_VALUES + """,
q AS (SELECT item, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v
      WHERE return_label = 0 AND value IS NOT NULL GROUP BY item),
counted AS (
  SELECT row, count(value) AS n_values,
         count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9) AS n_unusual
  FROM v JOIN q USING (item) GROUP BY row)
SELECT serial_number, fct_test_time, return_label, CAST(COALESCE(n_values, 0) AS BIGINT) AS n_values,
       CAST(COALESCE(n_unusual, 0) AS BIGINT) AS n_unusual,
       CASE WHEN n_values > 0 THEN CAST(n_unusual AS DOUBLE) / n_values END AS unusual_share
FROM numbered LEFT JOIN counted USING (row)
"""

# --------------------------------------------------------------------------- measurement profiles

_ENTRIES = f"""WITH e AS (
  SELECT serial_number, test_start_time, hour, unnest(map_keys(items)) AS item, unnest(map_values(items)) AS raw
  FROM test_runs WHERE station = 'FCT'),
v AS (SELECT *, {_numeric('raw')} AS value FROM e)"""

PROFILE_ITEMS_SQL = _ENTRIES + """
SELECT item,
       CASE WHEN count(value) = 0 THEN 'string' WHEN min(value) = max(value) THEN 'singleton' ELSE 'final' END AS kind,
       CAST(count(*) AS BIGINT) AS n_present, CAST(count(value) AS BIGINT) AS n_numeric,
       min(value) AS min_value, max(value) AS max_value
FROM v GROUP BY item
"""

COERCE_NUMERIC_ITEMS_SQL = _ENTRIES + """
SELECT serial_number, test_start_time, hour, item, raw, value FROM v
"""

MISSING_VALUE_REPORT_SQL = _ENTRIES + """,
n AS (SELECT count(*) AS n_rows FROM test_runs WHERE station = 'FCT' AND items IS NOT NULL),
per_key AS (SELECT item, count(*) AS present, count(*) FILTER (WHERE raw IS NULL) AS n_null,
                   count(*) FILTER (WHERE raw IS NOT NULL AND value IS NULL) AS n_bad FROM v GROUP BY item)
SELECT item, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows - present AS BIGINT) AS n_absent,
       CAST(n_null AS BIGINT) AS n_null, CAST(n_bad AS BIGINT) AS n_bad,
       CAST(n_rows - present + n_null + n_bad AS DOUBLE) / n_rows AS missing_share
FROM per_key, n
"""

# --------------------------------------------------------------------------- test log

TEST_LOG_EXTRACT_SQL = """
SELECT serial_number, test_result, test_start_time, version, line, machine, slot,
       CASE WHEN items IS NULL THEN '' ELSE CAST(to_json(items) AS VARCHAR) END AS items, hour, model, station
FROM test_runs
WHERE station = 'FCT' AND model = 'K41' AND hour BETWEEN '2026-03-02_00' AND '2026-03-22_23'
"""

VALIDATE_TEST_RUNS_SQL = """
WITH canon AS (
  SELECT serial_number, test_result, test_start_time, version, line, machine, slot,
         list_sort(map_entries(items)) AS items, hour, model, station FROM test_runs),
distinct_rows AS (SELECT *, count(*) AS copies FROM canon GROUP BY ALL),
conflict_keys AS (SELECT serial_number, test_start_time, hour FROM distinct_rows GROUP BY ALL HAVING count(*) > 1),
reasons AS (
  SELECT 'no_items' AS reason, count(*) FILTER (WHERE items IS NULL OR cardinality(items) = 0) AS n FROM test_runs
  UNION ALL SELECT 'bad_result', count(*) FILTER (WHERE test_result IS NULL
                                                  OR test_result NOT IN ('PASS', 'Pass', 'FAIL')) FROM test_runs
  UNION ALL SELECT 'late_load', count(*) FILTER (WHERE hour IS DISTINCT FROM
                                                 replace(substr(test_start_time, 1, 13), ' ', '_')) FROM test_runs
  UNION ALL SELECT 'exact_repeat', COALESCE(sum(copies - 1), 0) FROM distinct_rows
  UNION ALL SELECT 'key_conflict', COALESCE(sum(copies), 0) FROM distinct_rows
            WHERE (serial_number, test_start_time, hour) IN (SELECT * FROM conflict_keys))
SELECT reason, CAST(n AS BIGINT) AS n_rows FROM reasons
"""

# --------------------------------------------------------------------------- click lines

_CLICK_CTES = f"""WITH parts AS (SELECT line_id, string_split(replace(line, chr(9), ','), ',') AS f FROM ad_log_lines),
acc AS (SELECT line_id, CAST(f[1] AS INTEGER) AS label, list_slice(f, 2, 40) AS feats
        FROM parts WHERE len(f) = 40 AND f[1] IN ('0', '1')),
pairs AS (SELECT line_id, label, CAST(unnest(range(39)) AS INTEGER) AS feature_id, unnest(feats) AS value FROM acc),
scored AS (
  SELECT line_id, label,
         1.0 / (1.0 + exp(-least(greatest((len(list_filter(feats, lambda x: x <> '')) - 33) / 2.0, -20.0), 20.0))) AS p
  FROM acc),
dict AS (SELECT feature_id, value, CAST(row_number() OVER (ORDER BY feature_id, value) - 1 AS BIGINT) AS idx
         FROM (SELECT DISTINCT feature_id, value FROM pairs)),
tokens AS (SELECT DISTINCT line_id, label, value || CAST(feature_id AS VARCHAR) AS token FROM pairs),
hashed AS (SELECT line_id, label, CAST({_md5_mod('token', 32768)} AS INTEGER) AS bucket, count(*) AS n_tokens
           FROM tokens GROUP BY ALL),
splits AS (SELECT line_id, label,
                  CASE WHEN {_uniform('split:42', 'line_id')} < {0.8!r} THEN 'train'
                       WHEN {_uniform('split:42', 'line_id')} < {0.8 + 0.1!r} THEN 'validation'
                       ELSE 'test' END AS split FROM acc)"""

_LOSS = ("(-label * ln(CASE WHEN p = 0 THEN 1e-11 WHEN p = 1 THEN 1 - 1e-11 ELSE p END)"
         " - (1 - label) * ln(1 - CASE WHEN p = 0 THEN 1e-11 WHEN p = 1 THEN 1 - 1e-11 ELSE p END))")

PARSE_CLICK_LINES_SQL = _CLICK_CTES + "\nSELECT line_id, label, feature_id, value FROM pairs"

WEIGHTED_SPLIT_SQL = f"""
SELECT line_id, CASE WHEN {_uniform('split:42', 'line_id')} < {0.8!r} THEN 'train'
                     WHEN {_uniform('split:42', 'line_id')} < {0.8 + 0.1!r} THEN 'validation'
                     ELSE 'test' END AS split
FROM ad_log_lines
"""

DISTINCT_FEATURES_SQL = _CLICK_CTES + "\nSELECT DISTINCT feature_id, value FROM pairs"

ONE_HOT_DICTIONARY_SQL = _CLICK_CTES + "\nSELECT feature_id, value, idx FROM dict"

ONE_HOT_POINTS_SQL = _CLICK_CTES + """
SELECT p.line_id, CAST(p.label AS DOUBLE) AS label, list(d.idx ORDER BY d.idx) AS indices,
       list(1.0::DOUBLE ORDER BY d.idx) AS "values", (SELECT CAST(count(*) AS BIGINT) FROM dict) AS num_features
FROM pairs p JOIN dict d USING (feature_id, value) GROUP BY p.line_id, p.label
"""

ONE_HOT_STRICT_SQL = f'SELECT line_id, label, indices, num_features FROM ({ONE_HOT_POINTS_SQL})'

FEATURE_CARDINALITY_SQL = _CLICK_CTES + """
SELECT feature_id, CAST(count(DISTINCT value) AS BIGINT) AS n_values FROM pairs GROUP BY feature_id
"""

FEATURE_FREQUENCY_SQL = _CLICK_CTES + """
SELECT d.idx, CAST(count(*) AS BIGINT) AS n_lines FROM pairs p JOIN dict d USING (feature_id, value) GROUP BY d.idx
"""

FREQUENCY_HISTOGRAM_SQL = _CLICK_CTES + """,
freq AS (SELECT feature_id, value, count(*) AS n FROM pairs GROUP BY ALL),
binned AS (SELECT CASE WHEN n <= 1 THEN 1 WHEN n <= 2 THEN 2 WHEN n <= 4 THEN 4 WHEN n <= 8 THEN 8
                       WHEN n <= 16 THEN 16 WHEN n <= 32 THEN 32 WHEN n <= 64 THEN 64 WHEN n <= 128 THEN 128
                       WHEN n <= 256 THEN 256 WHEN n <= 512 THEN 512 WHEN n <= 1024 THEN 1024 END AS bin FROM freq)
SELECT CAST(bin AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n_features, ln(bin) AS log_bin,
       ln(count(*)) AS log_count
FROM binned WHERE bin IS NOT NULL GROUP BY bin
"""

LABEL_RATE_SQL = _CLICK_CTES + """
SELECT CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS rate
FROM acc
"""

HASH_FEATURES_SQL = _CLICK_CTES + """
SELECT line_id, CAST(label AS DOUBLE) AS label, bucket, CAST(n_tokens AS DOUBLE) AS n_tokens FROM hashed
"""

TOKEN_BUCKETS_SQL = _CLICK_CTES + f""",
tok_pairs AS (SELECT DISTINCT value || CAST(feature_id AS VARCHAR) AS token, feature_id, value FROM pairs)
SELECT t.token, min(t.feature_id) AS feature_id, arg_min(t.value, t.feature_id) AS value,
       CAST({_md5_mod('t.token', 32768)} AS INTEGER) AS bucket,
       (SELECT CAST(count(*) AS BIGINT) FROM tokens x WHERE x.token = t.token) AS n_lines
FROM tok_pairs t GROUP BY t.token
"""

SPARSITY_SUMMARY_SQL = _CLICK_CTES + """
SELECT 'one_hot' AS encoding, (SELECT CAST(count(*) AS BIGINT) FROM dict) AS d,
       CAST(count(*) AS BIGINT) AS nonzero_total,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM acc) / (SELECT count(*) FROM dict) AS avg_density
FROM pairs
UNION ALL
SELECT 'hashed', CAST(32768 AS BIGINT), CAST(count(*) AS BIGINT),
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM acc) / 32768.0
FROM hashed
"""

ROW_LOG_LOSS_SQL = _CLICK_CTES + f"\nSELECT line_id, label, p, {_LOSS} AS loss FROM scored"

MEAN_LOG_LOSS_SQL = _CLICK_CTES + f"\nSELECT CAST(count(*) AS BIGINT) AS n_lines, avg({_LOSS}) AS log_loss FROM scored"

BASELINE_LOG_LOSS_SQL = _CLICK_CTES + """,
per_split AS (SELECT split, count(*) AS n_lines, count(*) FILTER (WHERE label = 1) AS n_positive FROM splits GROUP BY 1),
rate AS (SELECT CAST(n_positive AS DOUBLE) / n_lines AS r FROM per_split WHERE split = 'train'),
q AS (SELECT r, CASE WHEN r = 0 THEN 1e-11 WHEN r = 1 THEN 1 - 1e-11 ELSE r END AS q FROM rate)
SELECT split, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_positive AS BIGINT) AS n_positive, r AS train_rate,
       -(n_positive * ln(q) + (n_lines - n_positive) * ln(1 - q)) / n_lines AS log_loss
FROM per_split, q
"""

_CUMULATIVE = """,
c AS (SELECT p AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM scored GROUP BY p),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS tp, count(*) FILTER (WHERE label <> 1) AS tn FROM scored),
cum AS (SELECT threshold, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg FROM c
        WINDOW w AS (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

ROC_CURVE_SQL = _CLICK_CTES + _CUMULATIVE + """
SELECT threshold, CASE WHEN tp > 0 THEN CAST(cum_pos AS DOUBLE) / tp END AS tpr,
       CASE WHEN tn > 0 THEN CAST(cum_neg AS DOUBLE) / tn END AS fpr
FROM cum, tot
"""

PRECISION_RECALL_CURVE_SQL = _CLICK_CTES + _CUMULATIVE + """,
full_recall AS (SELECT min(p) AS t FROM scored WHERE label = 1)
SELECT threshold, CAST(cum_pos AS DOUBLE) / (cum_pos + cum_neg) AS precision,
       CASE WHEN tp > 0 THEN CAST(cum_pos AS DOUBLE) / tp END AS recall
FROM cum, tot, full_recall WHERE full_recall.t IS NULL OR threshold >= full_recall.t
UNION ALL SELECT NULL, 1.0, 0.0
"""

CONFUSION_COUNTS_SQL = _CLICK_CTES + """
SELECT CAST(count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE p >= 0.5 AND label = 0) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE p < 0.5 AND label = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE p < 0.5 AND label = 1) AS BIGINT) AS fn
FROM scored
"""

CLASSIFICATION_REPORT_SQL = _CLICK_CTES + """,
pred AS (SELECT label, CAST(p >= 0.5 AS INTEGER) AS prediction FROM scored),
per AS (
  SELECT c AS cls, count(*) FILTER (WHERE label = c AND prediction = c) AS tp,
         count(*) FILTER (WHERE prediction = c) AS pp, count(*) FILTER (WHERE label = c) AS sup
  FROM pred, (VALUES (0), (1)) v(c) GROUP BY c),
m AS (
  SELECT cls, CASE WHEN pp > 0 THEN CAST(tp AS DOUBLE) / pp ELSE 0.0 END AS precision,
         CASE WHEN sup > 0 THEN CAST(tp AS DOUBLE) / sup ELSE 0.0 END AS recall, sup FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM m)
SELECT CAST(cls AS VARCHAR) AS class_name, precision, recall, f1, CAST(sup AS BIGINT) AS support FROM f
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(sup) > 0 THEN sum(precision * sup) / sum(sup) ELSE 0.0 END,
       CASE WHEN sum(sup) > 0 THEN sum(recall * sup) / sum(sup) ELSE 0.0 END,
       CASE WHEN sum(sup) > 0 THEN sum(f1 * sup) / sum(sup) ELSE 0.0 END,
       CAST(sum(sup) AS BIGINT)
FROM f
"""

EXPECTED_POSITIVES_SQL = _CLICK_CTES + """
SELECT sum(p) AS expected, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS actual,
       CAST(count(*) AS BIGINT) AS n_lines
FROM scored
"""

RANK_BY_SCORE_SQL = _CLICK_CTES + """
SELECT line_id, label, p, CAST(row_number() OVER (ORDER BY p DESC, line_id) AS BIGINT) AS rank FROM scored
"""

HASHED_MARGIN_SCORES_SQL = _CLICK_CTES + """,
dots AS (SELECT line_id, sum(n_tokens * ((bucket % 7) - 3)) / 10.0 AS dot FROM hashed GROUP BY line_id),
m AS (SELECT line_id, dot, least(greatest(dot - 1.0, -20.0), 20.0) AS margin FROM dots)
SELECT line_id, dot, margin, 1.0 / (1.0 + exp(-margin)) AS p FROM m
"""

PARSE_LIBSVM_POINTS_SQL = """
WITH t AS (SELECT point_id, string_split(trim(line), ' ') AS toks FROM sparse_points),
e AS (SELECT point_id, CAST(toks[1] AS DOUBLE) AS label,
             list_filter(list_slice(toks, 2, len(toks)), lambda x: x <> '') AS ents FROM t),
p AS (SELECT point_id, label,
             list_transform(ents, lambda x: CAST(string_split(x, ':')[1] AS INTEGER) - 1) AS indices,
             list_transform(ents, lambda x: CAST(string_split(x, ':')[2] AS DOUBLE)) AS "values" FROM e)
SELECT point_id, label, indices, "values",
       (SELECT CAST(max(list_max(indices)) + 1 AS INTEGER) FROM p) AS num_features
FROM p
"""
