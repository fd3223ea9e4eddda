"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent statement of a job's result over the input
tables registered as views under their own names; the test suite runs it in
DuckDB and compares it with the Spark job. The run day of the dated jobs is
the latest metadata snapshot day, 2026-12-30 in the bundled data, and the
capture day is 2026-12-31.
"""

from __future__ import annotations

_DATA_FILES = """
data_files AS (
  SELECT *, size_bytes AS sz FROM table_files
  WHERE NOT regexp_matches(
    substr(file_path, instr(file_path, '/' || table_name || '/') + length(table_name) + 2),
    '(^|/)[_.]')
)"""

TABLE_STORAGE_STATS_SQL = """
WITH f AS (
  SELECT *, NOT regexp_matches(
    substr(file_path, instr(file_path, '/' || table_name || '/') + length(table_name) + 2),
    '(^|/)[_.]') AS is_data
  FROM table_files)
SELECT project_name, table_name,
  count(*) FILTER (WHERE is_data)::BIGINT AS total_num_files,
  coalesce(sum(size_bytes) FILTER (WHERE is_data), 0)::BIGINT AS total_file_size,
  floor(epoch(max(modified_at) FILTER (WHERE is_data)))::BIGINT AS last_update_time
FROM f GROUP BY 1, 2
"""

STORAGE_BY_PROJECT_SQL = """
WITH f AS (
  SELECT *, NOT regexp_matches(
    substr(file_path, instr(file_path, '/' || table_name || '/') + length(table_name) + 2),
    '(^|/)[_.]') AS is_data
  FROM table_files)
SELECT project_name,
  count(DISTINCT table_name) FILTER (WHERE is_data)::BIGINT AS tables,
  count(*) FILTER (WHERE is_data)::BIGINT AS data_files,
  coalesce(sum(size_bytes) FILTER (WHERE is_data), 0)::BIGINT AS data_bytes,
  count(*) FILTER (WHERE NOT is_data)::BIGINT AS hidden_files,
  coalesce(sum(size_bytes) FILTER (WHERE NOT is_data), 0)::BIGINT AS hidden_bytes,
  count(*) FILTER (WHERE is_data AND size_bytes = 0)::BIGINT AS empty_files
FROM f GROUP BY 1
"""

PARTITION_STORAGE_STATS_SQL = (
    "WITH"
    + _DATA_FILES
    + """
SELECT project_name, table_name, partition_spec, count(*)::BIGINT AS files,
  sum(size_bytes)::BIGINT AS bytes, max(modified_at) AS last_modified
FROM data_files GROUP BY 1, 2, 3
"""
)

SMALL_FILE_TABLES_SQL = (
    "WITH"
    + _DATA_FILES
    + """
SELECT project_name, table_name, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS bytes,
  sum(size_bytes)::DOUBLE / count(*) AS avg_bytes
FROM data_files GROUP BY 1, 2
HAVING count(*) >= 100 AND sum(size_bytes) < 16777216 * count(*)
"""
)

_KV = """
kv AS (
  SELECT table_seq, line_no, project_name, line,
    CASE WHEN regexp_full_match(line, '\\s*') OR instr(line, ':') = 0 THEN NULL
         ELSE substr(line, 1, instr(line, ':') - 1) END AS key,
    CASE WHEN regexp_full_match(line, '\\s*') OR instr(line, ':') = 0 THEN NULL
         ELSE substr(line, instr(line, ':') + 1) END AS value
  FROM catalog_lines
),
wide AS (
  SELECT table_seq, max(project_name) AS project_name,
    max(value) FILTER (WHERE key = 'tableName') AS tablename,
    max(value) FILTER (WHERE key = 'owner') AS owner,
    max(value) FILTER (WHERE key = 'partitioned') AS partitioned,
    max(value) FILTER (WHERE key = 'columns') AS columns,
    max(value) FILTER (WHERE key = 'partitionColumns') AS partitioncolumns,
    max(value) FILTER (WHERE key = 'totalNumberFiles') AS totalnumberfiles,
    max(value) FILTER (WHERE key = 'totalFileSize') AS totalfilesize,
    max(value) FILTER (WHERE key = 'lastAccessTime') AS lastaccesstime,
    max(value) FILTER (WHERE key = 'lastUpdateTime') AS lastupdatetime
  FROM kv GROUP BY table_seq
)"""

CATALOG_PROPERTIES_WIDE_SQL = (
    "WITH"
    + _KV
    + """
SELECT table_seq, project_name, tablename, owner, partitioned, columns, totalnumberfiles,
  totalfilesize, lastaccesstime, lastupdatetime
FROM wide
"""
)

# Field counting: strip nested (...) and <...> groups, innermost first, then
# count the commas left at the top level of the struct body.
_FIELDS = """
CASE WHEN {v} IS NULL THEN NULL
     WHEN trim(CASE WHEN instr({v}, '{{') > 0 THEN regexp_extract({v}, '\\{{(.*)\\}}', 1) ELSE {v} END) = '' THEN 0
     ELSE length(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
            CASE WHEN instr({v}, '{{') > 0 THEN regexp_extract({v}, '\\{{(.*)\\}}', 1) ELSE {v} END,
            '<[^<>()]*>|\\([^<>()]*\\)', '', 'g'), '<[^<>()]*>|\\([^<>()]*\\)', '', 'g'),
            '<[^<>()]*>|\\([^<>()]*\\)', '', 'g'), '<[^<>()]*>|\\([^<>()]*\\)', '', 'g'),
            '[^,]', '', 'g')) + 1 END"""

_MS_TO_S = (
    "CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN floor(TRY_CAST({v} AS BIGINT) / 1000.0)::BIGINT END"
)

TABLE_SCHEMA_INFO_SQL = (
    "WITH"
    + _KV
    + f"""
SELECT table_seq, project_name, tablename AS table_name, owner, partitioned,
  (({_FIELDS.format(v='columns')}) + ({_FIELDS.format(v='partitioncolumns')}))::INT AS cols_cnt,
  {_MS_TO_S.format(v='lastaccesstime')} AS last_access_time
FROM wide
"""
)

DECLARED_FREQUENCY_SQL = """
SELECT DISTINCT project_name, substr(line, instr(line, ':') + 1) AS table_name,
  CASE WHEN suffix(substr(line, instr(line, ':') + 1), '_d') THEN 10
       WHEN suffix(substr(line, instr(line, ':') + 1), '_w') THEN 20
       WHEN suffix(substr(line, instr(line, ':') + 1), '_m') THEN 30 ELSE 80 END AS freq
FROM catalog_lines WHERE NOT regexp_full_match(line, '\\s*') AND instr(line, ':') > 0
  AND substr(line, 1, instr(line, ':') - 1) = 'tableName'
"""

_METADATA = (
    _KV
    + ","
    + _DATA_FILES
    + f""",
stats AS (
  SELECT project_name, table_name, count(*) AS n, sum(size_bytes) AS b,
    floor(epoch(max(modified_at)))::BIGINT AS t
  FROM data_files GROUP BY 1, 2
),
meta AS (
  SELECT w.project_name, w.tablename AS table_name, w.owner, w.partitioned,
    (({_FIELDS.format(v='w.columns')}) + ({_FIELDS.format(v='w.partitioncolumns')}))::INT AS cols_cnt,
    coalesce(s.n, 0)::BIGINT AS total_num_files, coalesce(s.b, 0)::BIGINT AS total_file_size,
    {_MS_TO_S.format(v='w.lastaccesstime')} AS last_access_time,
    s.t AS last_update_time,
    (CASE WHEN suffix(w.tablename, '_d') THEN 10 WHEN suffix(w.tablename, '_w') THEN 20
          WHEN suffix(w.tablename, '_m') THEN 30 ELSE 80 END)::INT AS freq,
    '2026-12-31' AS statis_date
  FROM wide w LEFT JOIN stats s ON s.project_name = w.project_name AND s.table_name = w.tablename
)"""
)

TABLE_METADATA_SNAPSHOT_SQL = "WITH" + _METADATA + "\nSELECT * FROM meta\n"

_BAND = """(CASE WHEN {lag} <= 1 THEN 10 WHEN {lag} <= 7 THEN 20 WHEN {lag} < 31 THEN 30
       WHEN {lag} < 91 THEN 50 ELSE 80 END)"""
_LAG = "abs(last_update_time - epoch(DATE '{day}')) / 86400.0"
_FREQ = """(CASE WHEN suffix(table_name, '_d') THEN 10 WHEN suffix(table_name, '_w') THEN 20
       WHEN suffix(table_name, '_m') THEN 30 ELSE 80 END)"""

OWNER_ASSET_SUMMARY_SQL = (
    "WITH"
    + _METADATA
    + f"""
SELECT owner, count(*)::BIGINT AS tables, coalesce(sum(total_file_size), 0)::BIGINT AS total_file_size,
  count(*) FILTER (WHERE {_BAND.format(lag=_LAG.format(day='2026-12-31'))} > freq)::BIGINT AS stale
FROM meta GROUP BY owner
"""
)

CATALOG_STORAGE_DRIFT_SQL = (
    "WITH"
    + _KV
    + ","
    + _DATA_FILES
    + """,
stats AS (SELECT project_name, table_name, count(*) AS n, sum(size_bytes) AS b FROM data_files GROUP BY 1, 2),
cmp AS (
  SELECT w.project_name, w.tablename AS table_name,
    CASE WHEN regexp_full_match(w.totalnumberfiles, '-?[0-9]+') THEN TRY_CAST(w.totalnumberfiles AS BIGINT) END AS catalog_files,
    CASE WHEN regexp_full_match(w.totalfilesize, '-?[0-9]+') THEN TRY_CAST(w.totalfilesize AS BIGINT) END AS catalog_bytes,
    coalesce(s.n, 0)::BIGINT AS listed_files, coalesce(s.b, 0)::BIGINT AS listed_bytes
  FROM wide w LEFT JOIN stats s ON s.project_name = w.project_name AND s.table_name = w.tablename
)
SELECT * FROM cmp
WHERE catalog_files IS DISTINCT FROM listed_files OR catalog_bytes IS DISTINCT FROM listed_bytes
"""
)

COLD_TABLES_SQL = (
    "WITH"
    + _KV
    + f""",
held AS (SELECT project_name, table_name, count(*) AS n, sum(size_bytes) AS b FROM table_files GROUP BY 1, 2)
SELECT w.project_name, w.tablename AS table_name, coalesce(h.n, 0)::BIGINT AS files,
  coalesce(h.b, 0)::BIGINT AS bytes, {_MS_TO_S.format(v='w.lastupdatetime')} AS last_update
FROM wide w LEFT JOIN held h ON h.project_name = w.project_name AND h.table_name = w.tablename
WHERE w.lastaccesstime = '0'
"""
)

ORPHAN_STORAGE_FILES_SQL = (
    "WITH"
    + _KV
    + """,
named AS (SELECT DISTINCT project_name, value AS table_name FROM kv WHERE key = 'tableName')
SELECT f.project_name, f.table_name, count(*)::BIGINT AS files, sum(f.size_bytes)::BIGINT AS bytes,
  max(f.modified_at) AS newest
FROM table_files f ANTI JOIN named n ON n.project_name = f.project_name AND n.table_name = f.table_name
GROUP BY 1, 2
"""
)

EMPTY_TABLES_SQL = (
    "WITH"
    + _KV
    + ","
    + _DATA_FILES
    + """,
named AS (SELECT DISTINCT project_name, value AS table_name FROM kv WHERE key = 'tableName'),
df AS (SELECT DISTINCT project_name, table_name FROM data_files),
prof AS (
  SELECT project_name, table_name, bool_or(row_cnt = 0) AS zero_rows
  FROM profile_history WHERE statis_date = '2026-12-31' GROUP BY 1, 2
)
SELECT n.project_name, n.table_name, (d.table_name IS NULL) AS no_files, p.zero_rows
FROM named n
LEFT JOIN df d ON d.project_name = n.project_name AND d.table_name = n.table_name
LEFT JOIN prof p ON p.project_name = n.project_name AND p.table_name = n.table_name
WHERE d.table_name IS NULL OR coalesce(p.zero_rows, false)
"""
)

CATALOG_LINE_QUARANTINE_SQL = """
WITH kv AS (
  SELECT *,
    CASE WHEN regexp_full_match(line, '\\s*') OR instr(line, ':') = 0 THEN NULL
         ELSE substr(line, 1, instr(line, ':') - 1) END AS key,
    CASE WHEN regexp_full_match(line, '\\s*') OR instr(line, ':') = 0 THEN NULL
         ELSE substr(line, instr(line, ':') + 1) END AS value
  FROM catalog_lines
),
known(k) AS (VALUES ('tableName'), ('owner'), ('location'), ('inputformat'), ('outputformat'), ('columns'),
  ('partitioned'), ('partitionColumns'), ('totalNumberFiles'), ('totalFileSize'), ('maxFileSize'),
  ('minFileSize'), ('lastAccessTime'), ('lastUpdateTime')),
checked AS (
  SELECT table_seq, line_no, project_name, line,
    CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
         WHEN instr(line, ':') = 0 THEN 'no_key'
         WHEN key NOT IN (SELECT k FROM known) THEN 'unknown_key'
         WHEN row_number() OVER (PARTITION BY table_seq, key ORDER BY line_no) > 1 THEN 'repeated_key'
         WHEN key IN ('totalNumberFiles', 'totalFileSize', 'maxFileSize', 'minFileSize', 'lastAccessTime',
                      'lastUpdateTime') AND NOT regexp_full_match(value, '-?[0-9]+') THEN 'not_integer'
    END AS reason
  FROM kv
),
tabs AS (SELECT table_seq, max(project_name) AS project_name FROM catalog_lines GROUP BY 1)
SELECT table_seq, line_no, project_name, line, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT t.table_seq, NULL::INT, t.project_name, NULL::VARCHAR, 'missing_key'
FROM tabs t CROSS JOIN known k
WHERE NOT EXISTS (SELECT 1 FROM kv WHERE kv.table_seq = t.table_seq AND kv.key = k.k)
"""

_DEDUP = """
pd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY project_name, table_name, statis_date
      ORDER BY row_cnt DESC NULLS LAST, distinct_cnt DESC NULLS LAST, null_cnt DESC NULLS LAST) AS rn
    FROM profile_history) WHERE rn = 1
),
md AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY project_name, table_name, statis_date
      ORDER BY owner DESC NULLS LAST, partitioned DESC NULLS LAST, cols_cnt DESC NULLS LAST,
        total_num_files DESC NULLS LAST, total_file_size DESC NULLS LAST,
        last_access_time DESC NULLS LAST, last_update_time DESC NULLS LAST) AS rn
    FROM metadata_history) WHERE rn = 1
)"""

_QUALITY_OF_DAY = (
    _DEDUP
    + f""",
hist AS (
  SELECT project_name, table_name, avg(row_cnt::DOUBLE) AS mean, stddev_pop(row_cnt::DOUBLE) AS sd
  FROM pd WHERE TRY_CAST(statis_date AS DATE) BETWEEN DATE '2026-12-30' - 30 AND DATE '2026-12-30'
  GROUP BY 1, 2
),
quality AS (
  SELECT p.project_name, p.table_name,
    coalesce(p.null_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE * m.cols_cnt::DOUBLE, 0), 0) AS null_score,
    coalesce(p.distinct_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE, 0), 0) AS uniq_score,
    CASE WHEN h.mean IS NULL OR h.mean = 0 THEN 0.0 ELSE 2.0 / (1.0 + exp(h.sd / h.mean)) END AS stab_score,
    1 - ({_BAND.format(lag='abs(m.last_update_time - epoch(DATE ' + "'2026-12-30'" + ')) / 86400.0')}
         - {_FREQ.replace('table_name', 'p.table_name')}) / 100.0 AS time_score,
    p.statis_date
  FROM pd p JOIN md m USING (project_name, table_name, statis_date)
  JOIN hist h USING (project_name, table_name)
  WHERE p.statis_date = '2026-12-30'
)"""
)

TABLE_QUALITY_SNAPSHOT_SQL = "WITH" + _QUALITY_OF_DAY + "\nSELECT * FROM quality\n"

TABLE_QUALITY_SNAPSHOT_ALL_HISTORY_SQL = (
    "WITH"
    + _QUALITY_OF_DAY.replace(
        "WHERE TRY_CAST(statis_date AS DATE) BETWEEN DATE '2026-12-30' - 30 AND DATE '2026-12-30'", ""
    )
    + "\nSELECT * FROM quality\n"
)

QUALITY_BACKFILL_SQL = (
    "WITH"
    + _DEDUP
    + f""",
hist AS (
  SELECT d.project_name, d.table_name, d.statis_date, avg(h.row_cnt::DOUBLE) AS mean,
    stddev_pop(h.row_cnt::DOUBLE) AS sd
  FROM pd d JOIN pd h ON h.project_name = d.project_name AND h.table_name = d.table_name
    AND TRY_CAST(h.statis_date AS DATE) BETWEEN TRY_CAST(d.statis_date AS DATE) - 30 AND TRY_CAST(d.statis_date AS DATE)
  GROUP BY 1, 2, 3
)
SELECT p.project_name, p.table_name,
  coalesce(p.null_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE * m.cols_cnt::DOUBLE, 0), 0) AS null_score,
  coalesce(p.distinct_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE, 0), 0) AS uniq_score,
  CASE WHEN h.mean IS NULL OR h.mean = 0 THEN 0.0 ELSE 2.0 / (1.0 + exp(h.sd / h.mean)) END AS stab_score,
  1 - ({_BAND.format(lag='abs(m.last_update_time - epoch(TRY_CAST(p.statis_date AS DATE))) / 86400.0')}
       - {_FREQ.replace('table_name', 'p.table_name')}) / 100.0 AS time_score,
  p.statis_date
FROM pd p JOIN md m USING (project_name, table_name, statis_date)
JOIN hist h USING (project_name, table_name, statis_date)
"""
)


def _values(quality_cte: str, group: str, mode: str = "own") -> str:
    """Entropy-weight values over rows of ``quality`` grouped by ``group``."""
    den = {
        "own": ("sn", "ss", "su"),
        "first": ("sn", "sn", "sn"),
    }[mode]
    return f"""{quality_cte},
g AS (
  SELECT {group}, count(*) AS n, sum(null_score) AS sn, sum(stab_score) AS ss, sum(uniq_score) AS su
  FROM quality GROUP BY {group}
),
pl AS (
  SELECT {', '.join('q.' + c.strip() for c in group.split(','))},
    sum(CASE WHEN g.{den[0]} > 0 AND q.null_score > 0 THEN (q.null_score / g.{den[0]}) * ln(q.null_score / g.{den[0]}) ELSE 0 END) AS hn,
    sum(CASE WHEN g.{den[1]} > 0 AND q.stab_score > 0 THEN (q.stab_score / g.{den[1]}) * ln(q.stab_score / g.{den[1]}) ELSE 0 END) AS hs,
    sum(CASE WHEN g.{den[2]} > 0 AND q.uniq_score > 0 THEN (q.uniq_score / g.{den[2]}) * ln(q.uniq_score / g.{den[2]}) ELSE 0 END) AS hu
  FROM quality q JOIN g USING ({group}) GROUP BY {', '.join('q.' + c.strip() for c in group.split(','))}
),
e AS (
  SELECT g.*,
    CASE WHEN g.{den[0]} > 0 AND g.n > 1 THEN -pl.hn / ln(g.n) ELSE 1.0 END AS en,
    CASE WHEN g.{den[1]} > 0 AND g.n > 1 THEN -pl.hs / ln(g.n) ELSE 1.0 END AS es,
    CASE WHEN g.{den[2]} > 0 AND g.n > 1 THEN -pl.hu / ln(g.n) ELSE 1.0 END AS eu
  FROM g JOIN pl USING ({group})
),
w AS (
  SELECT {group}, en, es, eu,
    CASE WHEN n <= 1 OR abs(3 - en - es - eu) < 1e-12 THEN 1.0 / 3 ELSE (1 - en) / (3 - en - es - eu) END AS wn,
    CASE WHEN n <= 1 OR abs(3 - en - es - eu) < 1e-12 THEN 1.0 / 3 ELSE (1 - es) / (3 - en - es - eu) END AS ws,
    CASE WHEN n <= 1 OR abs(3 - en - es - eu) < 1e-12 THEN 1.0 / 3 ELSE (1 - eu) / (3 - en - es - eu) END AS wu
  FROM e
),
vals AS (
  SELECT q.project_name, q.table_name,
    0.2 * w.wn * q.null_score + 0.4 * w.ws * q.stab_score + 0.4 * w.wu * q.uniq_score AS bvi_score,
    w.wn * q.null_score + w.ws * q.stab_score + w.wu * q.uniq_score AS ivi_score,
    w.wn * q.null_score + w.ws * q.stab_score + w.wu * q.uniq_score AS cvi_score,
    q.statis_date
  FROM quality q JOIN w USING ({group})
)"""


TABLE_VALUE_SNAPSHOT_SQL = "WITH" + _values(_QUALITY_OF_DAY, "project_name") + "\nSELECT * FROM vals\n"

TABLE_VALUE_SNAPSHOT_FIRST_DENOMINATOR_SQL = (
    "WITH" + _values(_QUALITY_OF_DAY, "project_name", "first") + "\nSELECT * FROM vals\n"
)

_QUALITY_BACKFILL_CTE = (
    _DEDUP
    + f""",
hist AS (
  SELECT d.project_name, d.table_name, d.statis_date, avg(h.row_cnt::DOUBLE) AS mean,
    stddev_pop(h.row_cnt::DOUBLE) AS sd
  FROM pd d JOIN pd h ON h.project_name = d.project_name AND h.table_name = d.table_name
    AND TRY_CAST(h.statis_date AS DATE) BETWEEN TRY_CAST(d.statis_date AS DATE) - 30 AND TRY_CAST(d.statis_date AS DATE)
  GROUP BY 1, 2, 3
),
quality AS (
  SELECT p.project_name, p.table_name,
    coalesce(p.null_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE * m.cols_cnt::DOUBLE, 0), 0) AS null_score,
    coalesce(p.distinct_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE, 0), 0) AS uniq_score,
    CASE WHEN h.mean IS NULL OR h.mean = 0 THEN 0.0 ELSE 2.0 / (1.0 + exp(h.sd / h.mean)) END AS stab_score,
    1 - ({_BAND.format(lag='abs(m.last_update_time - epoch(TRY_CAST(p.statis_date AS DATE))) / 86400.0')}
         - {_FREQ.replace('table_name', 'p.table_name')}) / 100.0 AS time_score,
    p.statis_date
  FROM pd p JOIN md m USING (project_name, table_name, statis_date)
  JOIN hist h USING (project_name, table_name, statis_date)
)"""
)

VALUE_BACKFILL_SQL = "WITH" + _values(_QUALITY_BACKFILL_CTE, "project_name, statis_date") + "\nSELECT * FROM vals\n"

PROJECT_QUALITY_SUMMARY_SQL = (
    "WITH"
    + _values(_QUALITY_BACKFILL_CTE, "project_name, statis_date")
    + """
SELECT q.project_name, q.statis_date, count(*)::BIGINT AS tables, avg(q.null_score) AS avg_null_score,
  avg(q.uniq_score) AS avg_uniq_score, avg(q.stab_score) AS avg_stab_score, avg(q.time_score) AS avg_time_score,
  avg(v.ivi_score) AS avg_ivi_score
FROM quality q JOIN vals v USING (project_name, table_name, statis_date)
GROUP BY 1, 2
"""
)

TOP_VALUE_ASSETS_SQL = (
    "WITH"
    + _values(_QUALITY_OF_DAY, "project_name")
    + """
SELECT project_name, rnk::INT AS rank, table_name, ivi_score, bvi_score FROM (
  SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY ivi_score DESC, table_name ASC) AS rnk
  FROM vals) WHERE rnk <= 10
"""
)

ENTROPY_WEIGHTS_SQL = (
    "WITH"
    + _values(_QUALITY_OF_DAY, "project_name")
    + """
SELECT project_name, 'null_score' AS criterion, wn AS weight FROM w
UNION ALL SELECT project_name, 'stab_score', ws FROM w
UNION ALL SELECT project_name, 'uniq_score', wu FROM w
"""
)

CRITERION_ENTROPY_SQL = (
    "WITH"
    + _values(_QUALITY_OF_DAY, "project_name")
    + """
SELECT project_name, 'null_score' AS criterion, en AS entropy FROM w
UNION ALL SELECT project_name, 'stab_score', es FROM w
UNION ALL SELECT project_name, 'uniq_score', eu FROM w
"""
)

CRITERION_SHARES_SQL = (
    "WITH"
    + _QUALITY_OF_DAY
    + """
SELECT project_name, table_name,
  null_score / nullif(sum(null_score) OVER (PARTITION BY project_name), 0) AS p_null,
  stab_score / nullif(sum(stab_score) OVER (PARTITION BY project_name), 0) AS p_stab,
  uniq_score / nullif(sum(uniq_score) OVER (PARTITION BY project_name), 0) AS p_uniq
FROM quality
"""
)

ROW_COUNT_HISTORY_STATS_SQL = (
    "WITH"
    + _DEDUP
    + """
SELECT project_name, table_name, count(*)::BIGINT AS days, avg(row_cnt::DOUBLE) AS mean,
  stddev_pop(row_cnt::DOUBLE) AS stddev
FROM pd WHERE TRY_CAST(statis_date AS DATE) BETWEEN DATE '2026-12-30' - 30 AND DATE '2026-12-30'
GROUP BY 1, 2
"""
)

STABILITY_SCORES_SQL = (
    "WITH"
    + _DEDUP
    + """
SELECT project_name, table_name,
  CASE WHEN avg(row_cnt::DOUBLE) = 0 THEN 0.0
       ELSE 2.0 / (1.0 + exp(stddev_pop(row_cnt::DOUBLE) / avg(row_cnt::DOUBLE))) END AS stab_score
FROM pd WHERE TRY_CAST(statis_date AS DATE) BETWEEN DATE '2026-12-30' - 30 AND DATE '2026-12-30'
GROUP BY 1, 2
"""
)

TIMELINESS_SCORES_SQL = (
    "WITH"
    + _DEDUP
    + f"""
SELECT project_name, table_name, {_FREQ}::INT AS freq,
  {_LAG.format(day='2026-12-30')} AS act_freq,
  1 - ({_BAND.format(lag=_LAG.format(day='2026-12-30'))} - {_FREQ}) / 100.0 AS time_score
FROM md WHERE statis_date = '2026-12-30'
"""
)

STALE_TABLES_SQL = (
    "WITH"
    + _DEDUP
    + f"""
SELECT * FROM (
  SELECT project_name, table_name, owner, {_FREQ}::INT AS freq,
    {_BAND.format(lag=_LAG.format(day='2026-12-30'))}::INT AS band,
    {_LAG.format(day='2026-12-30')} AS act_freq
  FROM md WHERE statis_date = '2026-12-30') WHERE band > freq
"""
)

COMPLETENESS_UNIQUENESS_SCORES_SQL = (
    "WITH"
    + _DEDUP
    + """
SELECT p.project_name, p.table_name,
  coalesce(p.null_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE * m.cols_cnt::DOUBLE, 0), 0) AS null_score,
  coalesce(p.distinct_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE, 0), 0) AS uniq_score
FROM pd p JOIN md m USING (project_name, table_name, statis_date) WHERE p.statis_date = '2026-12-30'
"""
)

UNPAIRED_SNAPSHOT_TABLES_SQL = """
WITH p AS (SELECT DISTINCT project_name, table_name FROM profile_history WHERE statis_date = '2026-12-30'),
m AS (SELECT DISTINCT project_name, table_name FROM metadata_history WHERE statis_date = '2026-12-30')
SELECT project_name, table_name, 'metadata' AS missing FROM (SELECT * FROM p EXCEPT SELECT * FROM m)
UNION ALL
SELECT project_name, table_name, 'profile' FROM (SELECT * FROM m EXCEPT SELECT * FROM p)
"""

SNAPSHOT_RERUN_CONFLICTS_SQL = """
SELECT project_name, table_name, statis_date, count(*)::BIGINT AS copies,
  count(DISTINCT (row_cnt, distinct_cnt, null_cnt))::BIGINT AS versions,
  min(row_cnt) AS min_row_cnt, max(row_cnt) AS max_row_cnt
FROM profile_history GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

ROW_COUNT_DAY_CHANGES_SQL = (
    "WITH"
    + _DEDUP
    + """,
lagged AS (
  SELECT project_name, table_name, statis_date, row_cnt,
    lag(statis_date) OVER (PARTITION BY project_name, table_name ORDER BY statis_date) AS prev_date,
    lag(row_cnt) OVER (PARTITION BY project_name, table_name ORDER BY statis_date) AS prev_row_cnt
  FROM pd
)
SELECT project_name, table_name, statis_date, prev_date, row_cnt, prev_row_cnt,
  row_cnt - prev_row_cnt AS delta, row_cnt::DOUBLE / nullif(prev_row_cnt, 0) AS ratio
FROM lagged WHERE prev_date IS NOT NULL
"""
)

SNAPSHOT_DATE_PARSE_SQL = """
SELECT statis_date,
  CASE WHEN regexp_full_match(statis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(try_strptime(statis_date, '%Y-%m-%d') AS DATE) END AS day,
  CASE WHEN regexp_full_match(statis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(try_strptime(statis_date, '%Y-%m-%d') AS DATE) > DATE '2026-12-31' END AS future
FROM (SELECT statis_date FROM profile_history UNION SELECT statis_date FROM metadata_history)
"""

_STAGED = """
staged AS (
  SELECT jmsfzh, max(sjhm) AS sjhm, max(cysjhm) AS cysjhm, max(xm) AS xm, max(cyxm) AS cyxm,
    max(hzhm) AS hzhm, max(jkkh) AS jkkh, max(jkdabh) AS jkdabh
  FROM person_staging WHERE jmsfzh IS NOT NULL GROUP BY jmsfzh
)"""

STAGED_IDENTITIES_SQL = "WITH" + _STAGED + "\nSELECT * FROM staged\n"

_MERGED = (
    _STAGED
    + """,
merged AS (
  SELECT m.jmsfzh, coalesce(s.sjhm, m.sjhm) AS sjhm, coalesce(s.cysjhm, m.cysjhm) AS cysjhm,
    coalesce(s.xm, m.xm) AS xm, coalesce(s.cyxm, m.cyxm) AS cyxm, coalesce(s.hzhm, m.hzhm) AS hzhm,
    coalesce(s.jkkh, m.jkkh) AS jkkh, coalesce(s.jkdabh, m.jkdabh) AS jkdabh, m.oneid
  FROM person_master m JOIN staged s ON s.jmsfzh = m.jmsfzh
),
fresh AS (
  SELECT jmsfzh, sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh FROM staged s
  WHERE NOT EXISTS (SELECT 1 FROM person_master m WHERE m.jmsfzh = s.jmsfzh)
  UNION ALL
  SELECT jmsfzh, sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh FROM person_staging WHERE jmsfzh IS NULL
),
top AS (SELECT coalesce(max(TRY_CAST(oneid AS DECIMAL(38, 0))), 0) AS m FROM person_master),
numbered AS (
  SELECT f.*, CAST(CAST(top.m + row_number() OVER (
      ORDER BY (f.jmsfzh IS NULL), f.jmsfzh COLLATE \"binary\", f.sjhm NULLS LAST, f.cysjhm NULLS LAST, f.xm NULLS LAST,
        f.cyxm NULLS LAST, f.hzhm NULLS LAST, f.jkkh NULLS LAST, f.jkdabh NULLS LAST) AS DECIMAL(38, 0)) AS VARCHAR) AS oneid
  FROM fresh f, top
)"""
)

KNOWN_IDENTITY_MERGE_SQL = "WITH" + _MERGED + "\nSELECT * FROM merged\n"

NEW_IDENTITY_IDS_SQL = "WITH" + _MERGED + "\nSELECT * FROM numbered\n"

IDENTITY_REFRESH_SQL = "WITH" + _MERGED + "\nSELECT * FROM numbered UNION ALL SELECT * FROM merged\n"

IDENTITY_REFRESH_KEEP_ABSENT_SQL = (
    "WITH"
    + _MERGED
    + """
SELECT * FROM numbered UNION ALL SELECT * FROM merged
UNION ALL SELECT * FROM person_master m
WHERE m.jmsfzh IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staged s WHERE s.jmsfzh = m.jmsfzh)
"""
)

DUPLICATE_STAGING_KEYS_SQL = """
SELECT jmsfzh, count(*)::BIGINT AS row_count,
  count(DISTINCT (sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh))::BIGINT AS version_count,
  count(DISTINCT src_system)::BIGINT AS source_count
FROM person_staging WHERE jmsfzh IS NOT NULL GROUP BY jmsfzh HAVING count(*) >= 2
"""

IDENTITY_ATTRIBUTE_CONFLICTS_SQL = """
WITH cells AS (
  UNPIVOT (SELECT jmsfzh, sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh FROM person_staging WHERE jmsfzh IS NOT NULL)
  ON sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh INTO NAME attribute VALUE value
)
SELECT jmsfzh, attribute, count(DISTINCT value)::BIGINT AS value_count, max(value) AS kept_value
FROM cells WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
"""

IDENTITY_CHANGE_AUDIT_SQL = (
    "WITH"
    + _STAGED
    + """,
pairs AS (
  SELECT m.jmsfzh, m.oneid,
    [m.sjhm, m.cysjhm, m.xm, m.cyxm, m.hzhm, m.jkkh, m.jkdabh] AS old_v,
    [coalesce(s.sjhm, m.sjhm), coalesce(s.cysjhm, m.cysjhm), coalesce(s.xm, m.xm), coalesce(s.cyxm, m.cyxm),
     coalesce(s.hzhm, m.hzhm), coalesce(s.jkkh, m.jkkh), coalesce(s.jkdabh, m.jkdabh)] AS new_v
  FROM person_master m JOIN staged s ON s.jmsfzh = m.jmsfzh
),
cells AS (
  SELECT jmsfzh, oneid, i,
    ['sjhm', 'cysjhm', 'xm', 'cyxm', 'hzhm', 'jkkh', 'jkdabh'][i] AS attribute,
    old_v[i] AS old_value, new_v[i] AS new_value
  FROM pairs, range(1, 8) t(i)
)
SELECT jmsfzh, oneid, attribute, old_value, new_value FROM cells
WHERE old_value IS DISTINCT FROM new_value
"""
)

STAGING_KEY_VALIDATION_SQL = """
WITH checked AS (
  SELECT *,
    CASE WHEN jmsfzh IS NULL THEN 'null'
         WHEN jmsfzh = '' THEN 'empty'
         WHEN NOT (length(jmsfzh) = 18 AND regexp_full_match(jmsfzh, '[0-9]{17}[0-9X]')) THEN 'format'
         WHEN substr(jmsfzh, 1, 17) = repeat(substr(jmsfzh, 1, 1), 17) THEN 'placeholder'
         WHEN substr(jmsfzh, 18, 1) <> substr('10X98765432', (
              (substr(jmsfzh, 1, 1)::INT * 7 + substr(jmsfzh, 2, 1)::INT * 9 + substr(jmsfzh, 3, 1)::INT * 10
             + substr(jmsfzh, 4, 1)::INT * 5 + substr(jmsfzh, 5, 1)::INT * 8 + substr(jmsfzh, 6, 1)::INT * 4
             + substr(jmsfzh, 7, 1)::INT * 2 + substr(jmsfzh, 8, 1)::INT * 1 + substr(jmsfzh, 9, 1)::INT * 6
             + substr(jmsfzh, 10, 1)::INT * 3 + substr(jmsfzh, 11, 1)::INT * 7 + substr(jmsfzh, 12, 1)::INT * 9
             + substr(jmsfzh, 13, 1)::INT * 10 + substr(jmsfzh, 14, 1)::INT * 5 + substr(jmsfzh, 15, 1)::INT * 8
             + substr(jmsfzh, 16, 1)::INT * 4 + substr(jmsfzh, 17, 1)::INT * 2) % 11) + 1, 1) THEN 'check'
    END AS reason
  FROM person_staging
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

BUCKETIZE_BALANCE_SQL = """
SELECT c_custkey, CASE WHEN c_acctbal IS NULL THEN NULL
  ELSE ((c_acctbal >= 0)::INT + (c_acctbal >= 2500)::INT + (c_acctbal >= 5000)::INT + (c_acctbal >= 7500)::INT)::DOUBLE
  END AS c_acctbal_bin
FROM customer
"""

BIN_MEAN_SMOOTHING_SQL = """
WITH b AS (
  SELECT c_custkey, c_acctbal, CASE WHEN c_acctbal IS NULL THEN NULL
    ELSE (c_acctbal >= 0)::INT + (c_acctbal >= 2500)::INT + (c_acctbal >= 5000)::INT + (c_acctbal >= 7500)::INT END AS bin
  FROM customer
)
SELECT c_custkey, CASE WHEN c_acctbal IS NULL THEN NULL ELSE avg(c_acctbal) OVER (PARTITION BY bin) END AS c_acctbal
FROM b
"""

CLASS_ENTROPY_SQL = """
WITH c AS (SELECT source, lang, count(*) AS c FROM documents GROUP BY 1, 2),
n AS (SELECT source, sum(c) AS n, count(*) AS classes FROM c GROUP BY 1)
SELECT c.source, n.n::BIGINT AS n, n.classes::BIGINT AS classes,
  CASE WHEN n.classes <= 1 THEN 0.0 ELSE -sum((c.c / n.n) * log2(c.c / n.n)) END AS entropy
FROM c JOIN n ON c.source IS NOT DISTINCT FROM n.source GROUP BY c.source, n.n, n.classes
"""

WEIGHTED_TERMS_SQL = """
SELECT vec_id, CASE WHEN embedding IS NULL THEN NULL
  ELSE list_transform(embedding[1:2], lambda x, i: x::DOUBLE * [0.5, 0.25][i]) END AS weighted
FROM embeddings
"""

SNAPSHOT_DATE_KEYS_SQL = """
SELECT event_id, ts, strftime(ts, '%Y-%m-%d') AS statis_date FROM events
"""

MIN_MAX_SCALING_SQL = """
WITH b AS (
  SELECT min(l_quantity) FILTER (WHERE NOT isnan(l_quantity)) AS lq, max(l_quantity) FILTER (WHERE NOT isnan(l_quantity)) AS hq,
    min(l_extendedprice) FILTER (WHERE NOT isnan(l_extendedprice)) AS lp, max(l_extendedprice) FILTER (WHERE NOT isnan(l_extendedprice)) AS hp,
    min(l_discount) FILTER (WHERE NOT isnan(l_discount)) AS ld, max(l_discount) FILTER (WHERE NOT isnan(l_discount)) AS hd
  FROM lineitem
)
SELECT l.*, [
  CASE WHEN isnan(l_quantity) THEN l_quantity WHEN hq = lq THEN CASE WHEN l_quantity IS NOT NULL THEN 0.5 END ELSE (l_quantity - lq) / (hq - lq) END,
  CASE WHEN isnan(l_extendedprice) THEN l_extendedprice WHEN hp = lp THEN CASE WHEN l_extendedprice IS NOT NULL THEN 0.5 END ELSE (l_extendedprice - lp) / (hp - lp) END,
  CASE WHEN isnan(l_discount) THEN l_discount WHEN hd = ld THEN CASE WHEN l_discount IS NOT NULL THEN 0.5 END ELSE (l_discount - ld) / (hd - ld) END
] AS norm_features
FROM lineitem l, b
"""


# The daily run on the capture day: metadata from the catalog and the listing,
# profile rows from the stored profile history.
_DAILY_QUALITY = (
    _METADATA
    + ","
    + _DEDUP.split("md AS (")[0].rstrip().rstrip(",")
    + f""",
md AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY project_name, table_name, statis_date
      ORDER BY owner DESC NULLS LAST, partitioned DESC NULLS LAST, cols_cnt DESC NULLS LAST,
        total_num_files DESC NULLS LAST, total_file_size DESC NULLS LAST,
        last_access_time DESC NULLS LAST, last_update_time DESC NULLS LAST) AS rn
    FROM meta) WHERE rn = 1
),
hist AS (
  SELECT project_name, table_name, avg(row_cnt::DOUBLE) AS mean, stddev_pop(row_cnt::DOUBLE) AS sd
  FROM pd WHERE TRY_CAST(statis_date AS DATE) BETWEEN DATE '2026-12-31' - 30 AND DATE '2026-12-31'
  GROUP BY 1, 2
),
quality AS (
  SELECT p.project_name, p.table_name,
    coalesce(p.null_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE * m.cols_cnt::DOUBLE, 0), 0) AS null_score,
    coalesce(p.distinct_cnt::DOUBLE / nullif(p.row_cnt::DOUBLE, 0), 0) AS uniq_score,
    CASE WHEN h.mean IS NULL OR h.mean = 0 THEN 0.0 ELSE 2.0 / (1.0 + exp(h.sd / h.mean)) END AS stab_score,
    1 - ({_BAND.format(lag='abs(m.last_update_time - epoch(DATE ' + "'2026-12-31'" + ')) / 86400.0')}
         - {_FREQ.replace('table_name', 'p.table_name')}) / 100.0 AS time_score,
    p.statis_date
  FROM pd p JOIN md m USING (project_name, table_name, statis_date)
  JOIN hist h USING (project_name, table_name)
  WHERE p.statis_date = '2026-12-31'
)"""
)

DAILY_ASSET_ASSESSMENT_SQL = "WITH" + _values(_DAILY_QUALITY, "project_name") + "\nSELECT * FROM vals\n"

PARTITION_GAPS_SQL = (
    "WITH"
    + _DATA_FILES
    + """,
present AS (
  SELECT DISTINCT project_name, table_name,
    regexp_extract(partition_spec, '(?:^|/)statis_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1) AS day
  FROM data_files WHERE suffix(table_name, '_d')
),
tabs AS (SELECT DISTINCT project_name, table_name FROM present WHERE day <> ''),
expected AS (
  SELECT project_name, table_name, strftime(d, '%Y-%m-%d') AS day
  FROM tabs, generate_series(DATE '2026-12-31' - 30, DATE '2026-12-31' - 1, INTERVAL 1 DAY) AS g(d)
)
SELECT project_name, table_name, day AS missing_day FROM expected e
WHERE NOT EXISTS (
  SELECT 1 FROM present p
  WHERE p.project_name = e.project_name AND p.table_name = e.table_name AND p.day = e.day)
"""
)

QUALITY_REGRESSIONS_SQL = (
    "WITH"
    + _QUALITY_BACKFILL_CTE
    + """,
lagged AS (
  SELECT *, lag(statis_date) OVER w AS prev_date, lag(null_score) OVER w AS p_null,
    lag(uniq_score) OVER w AS p_uniq, lag(stab_score) OVER w AS p_stab, lag(time_score) OVER w AS p_time
  FROM quality WINDOW w AS (PARTITION BY project_name, table_name ORDER BY statis_date)
),
cells AS (
  SELECT project_name, table_name, statis_date, prev_date, 'null_score' AS score, p_null AS prev_value,
    null_score AS value, null_score - p_null AS delta FROM lagged WHERE prev_date IS NOT NULL
  UNION ALL
  SELECT project_name, table_name, statis_date, prev_date, 'uniq_score', p_uniq, uniq_score, uniq_score - p_uniq
  FROM lagged WHERE prev_date IS NOT NULL
  UNION ALL
  SELECT project_name, table_name, statis_date, prev_date, 'stab_score', p_stab, stab_score, stab_score - p_stab
  FROM lagged WHERE prev_date IS NOT NULL
  UNION ALL
  SELECT project_name, table_name, statis_date, prev_date, 'time_score', p_time, time_score, time_score - p_time
  FROM lagged WHERE prev_date IS NOT NULL
)
SELECT * FROM cells
WHERE (score = 'null_score' AND delta >= 0.1) OR (score <> 'null_score' AND delta <= -0.1)
"""
)

SNAPSHOT_TABLE_SETUP_SQL = (
    "WITH"
    + _DEDUP
    + """
SELECT 'table_profile' AS snapshot_table, statis_date, count(*)::BIGINT AS rows,
  count(DISTINCT (project_name, table_name))::BIGINT AS tables
FROM pd WHERE TRY_CAST(try_strptime(statis_date, '%Y-%m-%d') AS DATE) IS NOT NULL
  AND regexp_full_match(statis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY statis_date
UNION ALL
SELECT 'table_metadata', statis_date, count(*)::BIGINT, count(DISTINCT (project_name, table_name))::BIGINT
FROM md WHERE TRY_CAST(try_strptime(statis_date, '%Y-%m-%d') AS DATE) IS NOT NULL
  AND regexp_full_match(statis_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY statis_date
"""
)

OWNER_QUALITY_SUMMARY_SQL = (
    "WITH"
    + _QUALITY_BACKFILL_CTE
    + """
SELECT m.owner, q.statis_date, count(*)::BIGINT AS tables, avg(q.null_score) AS avg_null_score,
  avg(q.uniq_score) AS avg_uniq_score, avg(q.stab_score) AS avg_stab_score, avg(q.time_score) AS avg_time_score
FROM quality q JOIN md m USING (project_name, table_name, statis_date)
GROUP BY m.owner, q.statis_date
"""
)

COLUMN_VALUE_ENTROPY_SQL = """
WITH cells AS (
  SELECT column_name, value FROM person_staging UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (jmsfzh, sjhm, cysjhm, xm, cyxm, hzhm, jkkh, jkdabh, load_date, src_system))
),
c AS (SELECT column_name, value, count(*) AS c FROM cells GROUP BY 1, 2),
n AS (SELECT column_name, sum(c) AS n, count(*) AS g FROM c GROUP BY 1)
SELECT c.column_name, count(c.value)::BIGINT AS distinct_values,
  coalesce(sum(c.c) FILTER (WHERE c.value IS NULL), 0)::BIGINT AS null_rows,
  CASE WHEN n.g <= 1 THEN 0.0 ELSE -sum((c.c / n.n) * log2(c.c / n.n)) END AS entropy_bits
FROM c JOIN n USING (column_name) GROUP BY c.column_name, n.n, n.g
"""

# The tables of the bundled data sets, profiled as one data set.
DATA_SET_TABLES = (
    "catalog_lines", "table_files", "profile_history", "metadata_history", "person_master",
    "person_staging", "region", "nation", "customer", "supplier", "part", "orders", "lineitem",
    "events", "documents", "embeddings", "pages", "benchmark", "labels", "conversations",
)

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_cnt FROM {t}" for t in DATA_SET_TABLES
)

DISTINCT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_cnt"
    for t in DATA_SET_TABLES
)


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "table_storage_stats": TABLE_STORAGE_STATS_SQL,
        "storage_by_project": STORAGE_BY_PROJECT_SQL,
        "partition_storage_stats": PARTITION_STORAGE_STATS_SQL,
        "small_file_tables": SMALL_FILE_TABLES_SQL,
        "catalog_properties_wide": CATALOG_PROPERTIES_WIDE_SQL,
        "table_schema_info": TABLE_SCHEMA_INFO_SQL,
        "declared_frequency": DECLARED_FREQUENCY_SQL,
        "table_metadata_snapshot": TABLE_METADATA_SNAPSHOT_SQL,
        "owner_asset_summary": OWNER_ASSET_SUMMARY_SQL,
        "catalog_storage_drift": CATALOG_STORAGE_DRIFT_SQL,
        "cold_tables": COLD_TABLES_SQL,
        "orphan_storage_files": ORPHAN_STORAGE_FILES_SQL,
        "empty_tables": EMPTY_TABLES_SQL,
        "catalog_line_quarantine": CATALOG_LINE_QUARANTINE_SQL,
        "table_quality_snapshot": TABLE_QUALITY_SNAPSHOT_SQL,
        "table_quality_snapshot_all_history": TABLE_QUALITY_SNAPSHOT_ALL_HISTORY_SQL,
        "quality_backfill": QUALITY_BACKFILL_SQL,
        "table_value_snapshot": TABLE_VALUE_SNAPSHOT_SQL,
        "table_value_snapshot_first_denominator": TABLE_VALUE_SNAPSHOT_FIRST_DENOMINATOR_SQL,
        "value_backfill": VALUE_BACKFILL_SQL,
        "project_quality_summary": PROJECT_QUALITY_SUMMARY_SQL,
        "top_value_assets": TOP_VALUE_ASSETS_SQL,
        "entropy_weights": ENTROPY_WEIGHTS_SQL,
        "criterion_entropy": CRITERION_ENTROPY_SQL,
        "criterion_shares": CRITERION_SHARES_SQL,
        "row_count_history_stats": ROW_COUNT_HISTORY_STATS_SQL,
        "stability_scores": STABILITY_SCORES_SQL,
        "timeliness_scores": TIMELINESS_SCORES_SQL,
        "stale_tables": STALE_TABLES_SQL,
        "completeness_uniqueness_scores": COMPLETENESS_UNIQUENESS_SCORES_SQL,
        "unpaired_snapshot_tables": UNPAIRED_SNAPSHOT_TABLES_SQL,
        "snapshot_rerun_conflicts": SNAPSHOT_RERUN_CONFLICTS_SQL,
        "row_count_day_changes": ROW_COUNT_DAY_CHANGES_SQL,
        "snapshot_date_parse": SNAPSHOT_DATE_PARSE_SQL,
        "staged_identities": STAGED_IDENTITIES_SQL,
        "known_identity_merge": KNOWN_IDENTITY_MERGE_SQL,
        "new_identity_ids": NEW_IDENTITY_IDS_SQL,
        "identity_refresh": IDENTITY_REFRESH_SQL,
        "identity_refresh_keep_absent": IDENTITY_REFRESH_KEEP_ABSENT_SQL,
        "duplicate_staging_keys": DUPLICATE_STAGING_KEYS_SQL,
        "identity_attribute_conflicts": IDENTITY_ATTRIBUTE_CONFLICTS_SQL,
        "identity_change_audit": IDENTITY_CHANGE_AUDIT_SQL,
        "staging_key_validation": STAGING_KEY_VALIDATION_SQL,
        "bucketize_balance": BUCKETIZE_BALANCE_SQL,
        "bin_mean_smoothing": BIN_MEAN_SMOOTHING_SQL,
        "class_entropy": CLASS_ENTROPY_SQL,
        "weighted_terms": WEIGHTED_TERMS_SQL,
        "snapshot_date_keys": SNAPSHOT_DATE_KEYS_SQL,
        "min_max_scaling": MIN_MAX_SCALING_SQL,
        "column_value_entropy": COLUMN_VALUE_ENTROPY_SQL,
        "daily_asset_assessment": DAILY_ASSET_ASSESSMENT_SQL,
        "partition_gaps": PARTITION_GAPS_SQL,
        "snapshot_table_setup": SNAPSHOT_TABLE_SETUP_SQL,
        "quality_regressions": QUALITY_REGRESSIONS_SQL,
        "owner_quality_summary": OWNER_QUALITY_SUMMARY_SQL,
    }
