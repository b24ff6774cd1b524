"""The results of the table jobs, stated once more as plain SQL (DuckDB dialect).

Each statement reads the landed tables as views named after them
(``calendar``, ``laps``, ``entrants``, ``drivers``, ``timing_sheets``,
``entry_lists``) and returns what the job of the same name returns. They are
an independent statement of the rules, used by the tests to check the Spark
plans; the shared steps are common table expressions composed below.

NaN is recognised through the value's text form: the column statistics of
the landed files leave NaN out, so a NaN test that DuckDB may answer from
statistics alone would miss them.
"""

from __future__ import annotations


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


RACES = """races AS (
  SELECT event_id, series, year, round, event_name,
         printf('%d_round_%02d_%s', year, round, replace(event_name, ' ', '_')) AS race_key
  FROM calendar WHERE event_format = 'conventional' AND round IS NOT NULL)"""

RACE_LAPS_CTE = """cand AS (
  SELECT l.* REPLACE (CASE WHEN (lower(CAST(l.lap_number AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.lap_number END AS lap_number,
                      CASE WHEN (lower(CAST(l.position AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE l.position END AS position)
  FROM laps l
  WHERE l.session = 'R' AND l.event_id IN (SELECT event_id FROM races)
    AND EXISTS (SELECT 1 FROM entrants e
                WHERE e.session = 'R' AND e.event_id = l.event_id AND e.driver_id = l.driver_id)),
versions AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id, driver_id, lap_number
    ORDER BY recorded_at DESC, lap_time_ms DESC NULLS LAST, position DESC NULLS LAST,
             session DESC NULLS LAST, car_number DESC NULLS LAST, driver_code DESC NULLS LAST,
             stint DESC NULLS LAST, compound DESC NULLS LAST, tyre_life DESC NULLS LAST,
             pit_in DESC NULLS LAST, pit_out DESC NULLS LAST, track_status DESC NULLS LAST,
             deleted DESC NULLS LAST) AS version
  FROM cand WHERE lap_number IS NOT NULL),
race_laps AS (
  SELECT event_id, driver_id, CAST(lap_number AS INTEGER) AS lap_number, compound, lap_time_ms,
         position, pit_in, recorded_at
  FROM versions WHERE version = 1)"""

STINTS_CTE = """stint_rows AS (
  SELECT event_id, driver_id, compound,
         min(lap_number) AS stint_start_lap, max(lap_number) AS stint_end_lap,
         count(*) AS stint_length, avg(lap_time_ms) / 1000.0 AS avg_lap_time,
         arg_min(position, lap_number) FILTER (WHERE position IS NOT NULL) AS start_position,
         arg_max(position, lap_number) FILTER (WHERE position IS NOT NULL) AS end_position
  FROM race_laps WHERE compound IS NOT NULL GROUP BY event_id, driver_id, compound),
stint_summary AS (
  SELECT s.event_id, r.year, r.round, r.event_name, s.driver_id, s.compound, s.stint_start_lap,
         s.stint_end_lap, s.stint_length, s.avg_lap_time, s.start_position, s.end_position
  FROM stint_rows s JOIN races r USING (event_id))"""

RUNS_CTE = """run_marks AS (
  SELECT *, CASE WHEN lag(compound) OVER (PARTITION BY event_id, driver_id ORDER BY lap_number)
                      IS NOT DISTINCT FROM compound THEN 0 ELSE 1 END AS change
  FROM race_laps WHERE compound IS NOT NULL),
run_numbers AS (
  SELECT *, CAST(sum(change) OVER (PARTITION BY event_id, driver_id ORDER BY lap_number
                                   ROWS UNBOUNDED PRECEDING) AS INTEGER) AS run
  FROM run_marks),
compound_runs AS (
  SELECT event_id, driver_id, run, max(compound) AS compound, min(lap_number) AS start_lap,
         max(lap_number) AS end_lap, count(*) AS laps, avg(lap_time_ms) / 1000.0 AS avg_lap_time,
         arg_min(position, lap_number) FILTER (WHERE position IS NOT NULL) AS start_position,
         arg_max(position, lap_number) FILTER (WHERE position IS NOT NULL) AS end_position
  FROM run_numbers GROUP BY event_id, driver_id, run)"""

FEATURES_CTE = """freq AS (SELECT driver_id, count(*) AS stints FROM stint_summary GROUP BY driver_id),
top AS (
  SELECT driver_id, stints, CAST(row_number() OVER (ORDER BY stints DESC, driver_id) AS INTEGER) AS rank
  FROM freq QUALIFY rank <= 20),
stats AS (SELECT max(stint_length) AS mx, min(year) AS lo, max(year) AS hi FROM stint_summary),
stint_features AS (
  SELECT s.event_id, s.driver_id, s.compound, s.year, s.round, s.stint_length, s.start_position,
         s.end_position, s.avg_lap_time AS stint_avg_lap_time_seconds,
         s.stint_length / stats.mx AS stint_length_normalized,
         s.end_position - s.start_position AS position_change,
         CASE WHEN s.driver_id IN (SELECT driver_id FROM top) THEN CAST(s.driver_id AS VARCHAR)
              ELSE 'OTHER' END AS driver_encoded,
         CASE WHEN stats.hi = stats.lo THEN NULL
              ELSE (s.year - stats.lo) / (stats.hi - stats.lo) END AS year_normalized
  FROM stint_summary s CROSS JOIN stats),
vocab AS (
  SELECT 'compound' AS kind, compound AS value,
         CAST(row_number() OVER (ORDER BY compound) AS INTEGER) AS ordinal
  FROM (SELECT DISTINCT compound FROM stint_features)
  UNION ALL
  SELECT 'driver', driver_encoded, CAST(row_number() OVER (ORDER BY driver_encoded) AS INTEGER)
  FROM (SELECT DISTINCT driver_encoded FROM stint_features)),
race_results AS (
  SELECT event_id, driver_id,
         arg_max(end_position, compound) FILTER (WHERE end_position IS NOT NULL) AS end_position,
         CAST(sum(stint_length) AS BIGINT) AS total_laps,
         coalesce(sum(position_change), 0.0) AS total_position_change
  FROM stint_features GROUP BY event_id, driver_id)"""

LATEST_LISTS_CTE = """latest_lists AS (
  SELECT event_id, list_id, race_name,
         CASE WHEN driver_ids IS NULL THEN CAST([] AS BIGINT[])
              ELSE list_filter(driver_ids, lambda x, i: x IS NOT NULL AND list_position(driver_ids, x) = i)
         END AS drivers,
         driver_ids IS NULL AS defaulted
  FROM entry_lists
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY submitted_at DESC, list_id DESC) = 1)"""

SHEET_CHECKS_CTE = r"""manual_rows AS (
  SELECT * FROM timing_sheets
  WHERE session = 'R' AND event_id IN (SELECT event_id FROM races)
    AND event_id IN (SELECT event_id FROM calendar WHERE timing_source = 'manual')),
checked AS (
  SELECT *, list_filter([
    CASE WHEN coalesce(regexp_full_match(trim(driver_ref), '[0-9]{1,19}'), false) THEN NULL ELSE 'driver_ref' END,
    CASE WHEN coalesce(regexp_full_match(trim(lap), '[0-9]+') AND TRY_CAST(trim(lap) AS DECIMAL(38,0)) >= 1, false)
         THEN NULL ELSE 'lap' END,
    CASE WHEN coalesce(trim(lap_time), '') = ''
              OR regexp_full_match(trim(lap_time), '[0-9]+:[0-5][0-9]\.[0-9]{3}')
              OR regexp_full_match(trim(lap_time), '[0-9]+\.[0-9]{3}') THEN NULL ELSE 'lap_time' END,
    CASE WHEN coalesce(trim(position), '') = ''
              OR coalesce(regexp_full_match(trim(position), '[0-9]+')
                          AND TRY_CAST(trim(position) AS DECIMAL(38,0)) >= 1, false)
         THEN NULL ELSE 'position' END], lambda x: x IS NOT NULL) AS failed
  FROM manual_rows),
quarantine AS (
  SELECT event_id, count(*) AS bad_rows, list_sort(list_distinct(flatten(list(failed)))) AS reasons,
         min(sheet_row_id) AS first_bad_row
  FROM checked WHERE len(failed) > 0 GROUP BY event_id),
manual_laps AS (
  SELECT event_id, CAST(trim(driver_ref) AS BIGINT) AS driver_id, CAST(trim(lap) AS INTEGER) AS lap_number,
         CASE WHEN regexp_full_match(trim(lap_time), '[0-9]+:[0-5][0-9]\.[0-9]{3}')
                THEN CAST(regexp_extract(trim(lap_time), '^([0-9]+):', 1) AS BIGINT) * 60000
                     + CAST(regexp_extract(trim(lap_time), ':([0-9]{2})\.', 1) AS BIGINT) * 1000
                     + CAST(regexp_extract(trim(lap_time), '\.([0-9]{3})$', 1) AS BIGINT)
              WHEN regexp_full_match(trim(lap_time), '[0-9]+\.[0-9]{3}')
                THEN CAST(regexp_extract(trim(lap_time), '^([0-9]+)\.', 1) AS BIGINT) * 1000
                     + CAST(regexp_extract(trim(lap_time), '\.([0-9]{3})$', 1) AS BIGINT)
         END AS lap_time_ms,
         CAST(nullif(trim(position), '') AS DOUBLE) AS position,
         CASE upper(trim(compound)) WHEN '' THEN NULL WHEN 'S' THEN 'SOFT' WHEN 'M' THEN 'MEDIUM'
              WHEN 'H' THEN 'HARD' WHEN 'W' THEN 'WET' WHEN 'I' THEN 'INTERMEDIATE'
              WHEN 'INTER' THEN 'INTERMEDIATE' ELSE upper(trim(compound)) END AS compound
  FROM checked WHERE event_id NOT IN (SELECT event_id FROM quarantine)
  QUALIFY row_number() OVER (PARTITION BY event_id, driver_id, lap_number ORDER BY sheet_row_id DESC) = 1),
manual_stints AS (
  SELECT event_id, driver_id, compound, min(lap_number) AS stint_start_lap, max(lap_number) AS stint_end_lap,
         count(*) AS stint_length, avg(lap_time_ms) / 1000.0 AS avg_lap_time,
         arg_min(position, lap_number) FILTER (WHERE position IS NOT NULL) AS start_position,
         arg_max(position, lap_number) FILTER (WHERE position IS NOT NULL) AS end_position
  FROM manual_laps WHERE compound IS NOT NULL GROUP BY event_id, driver_id, compound)"""

_LAPS = with_ctes(RACES, RACE_LAPS_CTE)
_STINTS = with_ctes(RACES, RACE_LAPS_CTE, STINTS_CTE)
_RUNS = with_ctes(RACES, RACE_LAPS_CTE, RUNS_CTE)
_FEATURES = with_ctes(RACES, RACE_LAPS_CTE, STINTS_CTE, FEATURES_CTE)
_SHEETS = with_ctes(RACES, SHEET_CHECKS_CTE)

RACE_CALENDAR = with_ctes(RACES) + "SELECT * FROM races"

CALENDAR_EXCLUSIONS = """SELECT event_id, event_format,
       CASE WHEN round IS NULL THEN 'no_round' ELSE 'format' END AS reason
FROM calendar WHERE NOT (event_format = 'conventional' AND round IS NOT NULL)"""

PENDING_RACES_NONE_STORED = with_ctes(RACES) + "SELECT event_id, race_key FROM races"

RACE_LAPS = _LAPS + "SELECT * FROM race_laps"

STINT_SUMMARY = _STINTS + "SELECT * FROM stint_summary"

STINT_SUMMARY_KEYS_AND_VALUES = _STINTS + """SELECT event_id, driver_id, compound, stint_start_lap, stint_end_lap,
       stint_length, avg_lap_time, start_position, end_position FROM stint_summary"""

COMPOUND_RUNS = _RUNS + "SELECT * FROM compound_runs"

STRATEGY_MIX = _RUNS + """SELECT event_id, strategy, CAST(max(n) - 1 AS INTEGER) AS stops, count(*) AS drivers
FROM (SELECT event_id, driver_id, string_agg(compound, '-' ORDER BY run) AS strategy, count(*) AS n
      FROM compound_runs GROUP BY event_id, driver_id)
GROUP BY event_id, strategy"""

PIT_STOP_SUMMARY = _RUNS + """SELECT l.event_id, l.driver_id, count(*) AS laps,
       count(*) FILTER (WHERE l.pit_in) AS pit_entries,
       CAST(greatest(coalesce(max(r.n), 0) - 1, 0) AS BIGINT) AS compound_changes
FROM race_laps l
LEFT JOIN (SELECT event_id, driver_id, count(*) AS n FROM compound_runs GROUP BY event_id, driver_id) r
  USING (event_id, driver_id)
GROUP BY l.event_id, l.driver_id"""

RACE_RESULTS_LAP_ORDER = _STINTS + """SELECT event_id, driver_id,
       arg_min(start_position, stint_start_lap) FILTER (WHERE start_position IS NOT NULL) AS start_position,
       arg_max(end_position, stint_end_lap) FILTER (WHERE end_position IS NOT NULL) AS end_position,
       CAST(sum(stint_length) AS BIGINT) AS total_laps
FROM stint_summary GROUP BY event_id, driver_id"""

DRIVER_COMPOUND_SHARE = _STINTS + """SELECT driver_id, compound, laps, laps / sum(laps) OVER (PARTITION BY driver_id) AS share
FROM (SELECT driver_id, compound, CAST(sum(stint_length) AS BIGINT) AS laps
      FROM stint_summary GROUP BY driver_id, compound)"""

STINT_LENGTH_PROFILE = _STINTS + """SELECT c.series, s.compound, count(*) AS stints, avg(s.stint_length) AS mean_length,
       max(s.stint_length) AS max_length
FROM stint_summary s JOIN calendar c USING (event_id) GROUP BY c.series, s.compound"""

RECORD_COUNTS = _STINTS + """, per_race AS (SELECT year, event_id, count(*) AS stints FROM stint_summary GROUP BY year, event_id)
SELECT 'race' AS level, year, event_id, stints FROM per_race
UNION ALL SELECT 'season', year, NULL, CAST(sum(stints) AS BIGINT) FROM per_race GROUP BY year
UNION ALL SELECT 'total', NULL, NULL, CAST(coalesce(sum(stints), 0) AS BIGINT) FROM per_race"""

COMPOUND_PACE = _LAPS + """SELECT c.series, c.year, l.compound, count(*) AS laps, count(DISTINCT l.driver_id) AS drivers,
       count(l.lap_time_ms) AS laps_timed, avg(l.lap_time_ms) / 1000.0 AS mean_lap_time
FROM race_laps l JOIN calendar c USING (event_id)
WHERE l.compound IS NOT NULL GROUP BY c.series, c.year, l.compound"""

FASTEST_LAPS = _LAPS + """SELECT event_id, driver_id, lap_number, lap_time_ms, compound FROM race_laps
WHERE lap_time_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY lap_time_ms, lap_number, driver_id) = 1"""

LAP_LEADERS = _LAPS + """, per_lap AS (
  SELECT event_id, lap_number, min(driver_id) AS leader, count(DISTINCT driver_id) AS leaders
  FROM race_laps WHERE position = 1 GROUP BY event_id, lap_number)
SELECT *, count(*) OVER (PARTITION BY event_id, leader ORDER BY lap_number ROWS UNBOUNDED PRECEDING) AS laps_led
FROM per_lap"""

RACE_OVERVIEW = _LAPS + """SELECT l.event_id, c.series, c.year, count(DISTINCT l.driver_id) AS drivers, count(*) AS laps,
       count(DISTINCT l.compound) AS compounds, min(l.lap_time_ms) AS fastest_lap_ms,
       avg(l.lap_time_ms) / 1000.0 AS mean_lap_time
FROM race_laps l JOIN calendar c USING (event_id) GROUP BY l.event_id, c.series, c.year"""

DISTINCT_DRIVERS_PER_SEASON_EXACT = _LAPS + """SELECT c.series, c.year, count(DISTINCT l.event_id) AS races,
       count(DISTINCT l.driver_id) AS drivers
FROM race_laps l JOIN calendar c USING (event_id) GROUP BY c.series, c.year"""

FREQUENT_DRIVERS_EXACT = _LAPS + """SELECT driver_id, laps, laps / n AS share
FROM (SELECT driver_id, count(*) AS laps, sum(count(*)) OVER () AS n FROM race_laps GROUP BY driver_id)
WHERE laps >= 0.01 * n"""

DRIVER_DIRECTORY = _LAPS + """, per_driver AS (
  SELECT p.driver_id, count(*) AS races, count(DISTINCT c.series) AS series, min(c.year) AS first_year,
         max(c.year) AS last_year
  FROM (SELECT DISTINCT driver_id, event_id FROM race_laps) p JOIN calendar c USING (event_id)
  GROUP BY p.driver_id)
SELECT d.driver_id, d.driver_code,
       trim(nfc_normalize(d.first_name)) || ' ' || trim(nfc_normalize(d.last_name)) AS display_name,
       coalesce(races, 0) AS races, coalesce(series, 0) AS series, first_year, last_year
FROM drivers d LEFT JOIN per_driver USING (driver_id)"""

NON_ENTRANT_LAPS = with_ctes(RACES) + """SELECT event_id, driver_id, count(*) AS rows FROM laps l
WHERE session = 'R' AND event_id IN (SELECT event_id FROM races)
  AND NOT EXISTS (SELECT 1 FROM entrants e
                  WHERE e.session = 'R' AND e.event_id = l.event_id AND e.driver_id = l.driver_id)
GROUP BY event_id, driver_id"""

NON_STARTERS = _LAPS + """SELECT e.event_id, e.driver_id, max(e.car_number) AS car_number, max(e.team) AS team
FROM entrants e
WHERE e.session = 'R' AND e.event_id IN (SELECT event_id FROM races)
  AND e.event_id IN (SELECT event_id FROM race_laps)
  AND NOT EXISTS (SELECT 1 FROM race_laps r WHERE r.event_id = e.event_id AND r.driver_id = e.driver_id)
GROUP BY e.event_id, e.driver_id"""

LATE_LAP_CORRECTIONS_ONE_DAY = with_ctes(RACES) + """, rows AS (
  SELECT l.*, l.recorded_at > c.event_date + INTERVAL 1 DAY AS late
  FROM laps l JOIN calendar c USING (event_id)
  WHERE l.session = 'R' AND l.event_id IN (SELECT event_id FROM races))
SELECT event_id, count(*) FILTER (WHERE late) AS late_rows,
       count(DISTINCT CASE WHEN late AND lap_number IS NOT NULL AND NOT (lower(CAST(lap_number AS VARCHAR)) IN ('nan', '-nan'))
                           THEN struct_pack(d := driver_id, l := lap_number) END) AS late_laps,
       max(recorded_at) AS last_recorded_at
FROM rows GROUP BY event_id HAVING count(*) FILTER (WHERE late) > 0"""

LAP_QUALITY_REPORT = """WITH plain AS (SELECT * REPLACE (
    CASE WHEN lower(CAST(lap_number AS VARCHAR)) NOT IN ('nan', '-nan') THEN lap_number END AS lap_number,
    CASE WHEN lower(CAST(stint AS VARCHAR)) NOT IN ('nan', '-nan') THEN stint END AS stint,
    CASE WHEN lower(CAST(tyre_life AS VARCHAR)) NOT IN ('nan', '-nan') THEN tyre_life END AS tyre_life,
    CASE WHEN lower(CAST(position AS VARCHAR)) NOT IN ('nan', '-nan') THEN position END AS position) FROM laps),
copies AS (SELECT *, count(*) AS n FROM plain GROUP BY ALL),
keys AS (
  SELECT event_id, session, driver_id, CASE WHEN (lower(CAST(lap_number AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE lap_number END AS lap,
         sum(n) AS raw, count(*) AS dist,
         sum(n) FILTER (WHERE compound IS NULL) AS nc, sum(n) FILTER (WHERE lap_time_ms IS NULL) AS nt,
         sum(n) FILTER (WHERE position IS NULL OR (lower(CAST(position AS VARCHAR)) IN ('nan', '-nan'))) AS mp
  FROM copies GROUP BY ALL)
SELECT event_id, session, CAST(sum(raw) AS BIGINT) AS raw_rows, CAST(sum(dist) AS BIGINT) AS distinct_rows,
       count(*) FILTER (WHERE lap IS NOT NULL) AS lap_keys,
       count(*) FILTER (WHERE lap IS NOT NULL AND dist > 1) AS corrected_keys,
       CAST(coalesce(sum(raw) FILTER (WHERE lap IS NULL), 0) AS BIGINT) AS null_lap_number,
       CAST(coalesce(sum(nc), 0) AS BIGINT) AS null_compound, CAST(coalesce(sum(nt), 0) AS BIGINT) AS null_lap_time,
       CAST(coalesce(sum(mp), 0) AS BIGINT) AS missing_position
FROM keys GROUP BY event_id, session"""

DRIVER_FREQUENCY = _FEATURES + "SELECT * FROM freq"

TOP_DRIVERS = _FEATURES + "SELECT driver_id, stints, rank FROM top"

SCALING_STATS = _STINTS + """SELECT max(stint_length) AS max_stint_length, min(year) AS min_year, max(year) AS max_year
FROM stint_summary"""

STINT_FEATURES = _FEATURES + """SELECT event_id, driver_id, compound, year, stint_avg_lap_time_seconds,
       stint_length_normalized, position_change, driver_encoded, year_normalized FROM stint_features"""

FITTED_VOCABULARY = _FEATURES + "SELECT * FROM vocab"

FEATURE_ORDER = _FEATURES + """SELECT feature, CAST(row_number() OVER (ORDER BY grp, sub) AS INTEGER) AS ordinal FROM (
  SELECT f AS feature, 0 AS grp, i AS sub FROM (VALUES ('stint_avg_lap_time_seconds', 1),
      ('stint_length_normalized', 2), ('start_position', 3), ('year_normalized', 4)) t(f, i)
  UNION ALL SELECT 'compound_' || value, 1, ordinal FROM vocab WHERE kind = 'compound'
  UNION ALL SELECT 'driver_encoded', 2, 0
  UNION ALL SELECT 'driver_' || value, 3, ordinal FROM vocab WHERE kind = 'driver')"""

RACE_RESULTS = _FEATURES + "SELECT * FROM race_results"

RACE_FEATURES = _FEATURES + """SELECT event_id, driver_id, avg(stint_avg_lap_time_seconds) AS stint_avg_lap_time_seconds,
       sum(stint_length_normalized) AS stint_length_normalized,
       arg_min(start_position, compound) FILTER (WHERE start_position IS NOT NULL) AS start_position,
       max(year_normalized) AS year_normalized
FROM stint_features GROUP BY event_id, driver_id"""

COMPOUND_USAGE = _FEATURES + """SELECT p.event_id, p.driver_id, 'compound_' || v.value AS feature, count(s.compound) AS stints
FROM (SELECT DISTINCT event_id, driver_id FROM stint_features) p
CROSS JOIN (SELECT value FROM vocab WHERE kind = 'compound') v
LEFT JOIN stint_features s ON s.event_id = p.event_id AND s.driver_id = p.driver_id AND s.compound = v.value
GROUP BY p.event_id, p.driver_id, v.value"""

DRIVER_FLAGS = _FEATURES + """SELECT event_id, driver_id, 'driver_' || max(driver_encoded) AS flag,
       coalesce(TRY_CAST(max(driver_encoded) AS DOUBLE), 0.0) AS driver_encoded
FROM stint_features GROUP BY event_id, driver_id"""

DRIVER_SEASON_SUMMARY = _FEATURES + """, dss AS (
  SELECT r.driver_id, c.year, count(*) AS races, CAST(sum(r.total_laps) AS BIGINT) AS laps,
         count(*) FILTER (WHERE r.end_position = 1) AS wins, count(*) FILTER (WHERE r.end_position <= 3) AS podiums,
         avg(r.end_position) AS mean_end_position, -sum(r.total_position_change) AS places_gained
  FROM race_results r JOIN calendar c USING (event_id) GROUP BY r.driver_id, c.year)
"""

POSITION_GAIN_LEADERS = DRIVER_SEASON_SUMMARY + """SELECT year, CAST(rank AS INTEGER) AS rank, driver_id, places_gained FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY places_gained DESC, driver_id) AS rank FROM dss)
WHERE rank <= 10"""

DRIVER_SEASON_SUMMARY = DRIVER_SEASON_SUMMARY + "SELECT * FROM dss"

COMPOUND_POSITION_CHANGE = _FEATURES + """SELECT c.series, f.year, f.compound, count(*) AS stints,
       count(f.position_change) AS known, avg(f.position_change) AS mean_change
FROM stint_features f JOIN calendar c USING (event_id) GROUP BY c.series, f.year, f.compound"""

CLASSIFICATION_REPORT = _FEATURES + """, ranked AS (
  SELECT r.event_id, upper(ra.event_name) AS title, r.driver_id,
         CAST(row_number() OVER (PARTITION BY r.event_id
              ORDER BY r.end_position ASC NULLS LAST, r.total_laps DESC, r.driver_id) AS INTEGER) AS position
  FROM race_results r JOIN races ra USING (event_id)),
tiered AS (
  SELECT *, CASE WHEN position = 1 THEN '[P1]' WHEN position = 2 THEN '[P2]' WHEN position = 3 THEN '[P3]'
                 WHEN position <= 10 THEN '[POINTS]' ELSE '' END AS indicator
  FROM ranked)
SELECT event_id, title, position, driver_id, indicator,
       printf('%2d. %d %s', position, driver_id, indicator) AS line
FROM tiered"""

HOLDOUT_SPLIT = _STINTS + """SELECT event_id, driver_id,
       CASE WHEN CAST('0x' || substr(md5('42|' || event_id || '|' || driver_id), 1, 8) AS BIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT event_id, driver_id FROM stint_summary)"""

QUARANTINE_RACES = _SHEETS + "SELECT * FROM quarantine"

MANUAL_STINTS = _SHEETS + "SELECT * FROM manual_stints"

COMBINED_STINTS = with_ctes(RACES, RACE_LAPS_CTE, STINTS_CTE, SHEET_CHECKS_CTE) + """SELECT *, 'feed' AS source FROM stint_summary
UNION ALL
SELECT m.event_id, c.year, c.round, c.event_name, m.driver_id, m.compound, m.stint_start_lap, m.stint_end_lap,
       m.stint_length, m.avg_lap_time, m.start_position, m.end_position, 'manual'
FROM manual_stints m LEFT JOIN calendar c USING (event_id)"""

LATEST_ENTRY_LISTS_NO_DEFAULT = with_ctes(LATEST_LISTS_CTE) + "SELECT * FROM latest_lists"

GRID_POSITIONS_NO_DEFAULT = with_ctes(LATEST_LISTS_CTE) + """SELECT event_id, unnest(drivers) AS driver_id,
       CAST(generate_subscripts(drivers, 1) AS INTEGER) AS start_position
FROM latest_lists"""

ENTRY_LIST_ISSUES = """SELECT list_id, event_id, driver_ids IS NULL AS null_list,
       coalesce(len(driver_ids) = 0, false) AS empty_list,
       CAST(coalesce(len(list_filter(driver_ids, lambda x: x IS NULL)), 0) AS INTEGER) AS null_ids,
       CAST(coalesce(len(list_filter(driver_ids, lambda x: x IS NOT NULL))
                     - len(list_distinct(list_filter(driver_ids, lambda x: x IS NOT NULL))), 0) AS INTEGER) AS repeated_ids,
       CAST(coalesce((SELECT count(*) FROM unnest(e.driver_ids) AS u(d)
                      WHERE d IS NOT NULL AND d NOT IN (SELECT driver_id FROM drivers)), 0) AS INTEGER) AS unknown_ids,
       row_number() OVER (PARTITION BY event_id ORDER BY submitted_at DESC, list_id DESC) > 1 AS superseded
FROM entry_lists e"""

LAP_FEED_AUDIT = """SELECT event_id, session, count(*) AS rows, count(DISTINCT driver_id) AS drivers,
       max(recorded_at) AS last_recorded_at
FROM laps GROUP BY event_id, session"""

CLOCK_CTE = """driver_laps AS (
  SELECT *, lap_number - count(lap_time_ms) OVER so_far AS lost, coalesce(sum(lap_time_ms) OVER so_far, 0) AS known_ms
  FROM race_laps WHERE lap_number >= 1
  WINDOW so_far AS (PARTITION BY event_id, driver_id ORDER BY lap_number)),
typical AS (
  SELECT event_id, driver_id, list_sort(list(lap_time_ms))[(count(*) + 1) // 2] AS lap_ms
  FROM race_laps WHERE lap_number >= 1 AND lap_time_ms IS NOT NULL GROUP BY event_id, driver_id),
clock AS (
  SELECT event_id, driver_id, lap_number, CAST(known_ms + lost * t.lap_ms AS BIGINT) AS elapsed_ms, lost > 0 AS estimated
  FROM driver_laps LEFT JOIN typical t USING (event_id, driver_id))"""

_CLOCK = with_ctes(RACES, RACE_LAPS_CTE, CLOCK_CTE)

GAP_TO_CAR_AHEAD = _CLOCK + """, crossings AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY elapsed_ms, lap_number DESC, driver_id) AS place
  FROM clock WHERE elapsed_ms IS NOT NULL),
ahead AS (
  SELECT c.event_id, c.driver_id, c.lap_number, max(o.place) AS place
  FROM crossings c JOIN crossings o ON o.event_id = c.event_id AND o.place < c.place AND o.driver_id <> c.driver_id
  GROUP BY ALL)
SELECT c.event_id, c.driver_id, c.lap_number, c.elapsed_ms, c.estimated, o.driver_id AS ahead_driver_id,
       o.lap_number AS ahead_lap_number, c.elapsed_ms - o.elapsed_ms AS gap_ms
FROM clock c LEFT JOIN ahead a USING (event_id, driver_id, lap_number)
LEFT JOIN crossings o ON o.event_id = a.event_id AND o.place = a.place"""

LIVE_RACE_ORDER = _CLOCK + """, latest AS (
  SELECT event_id, driver_id, lap_number AS last_lap, elapsed_ms FROM clock
  QUALIFY row_number() OVER (PARTITION BY event_id, driver_id ORDER BY lap_number DESC) = 1),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_id ORDER BY last_lap DESC, elapsed_ms NULLS LAST, driver_id) AS INTEGER)
            AS position FROM latest)
SELECT p.event_id, p.driver_id, p.position, p.last_lap, p.elapsed_ms, l.last_lap - p.last_lap AS laps_down,
       CASE WHEN l.last_lap = p.last_lap THEN p.elapsed_ms - l.elapsed_ms END AS gap_ms
FROM placed p JOIN placed l ON l.event_id = p.event_id AND l.position = 1"""

CLOSE_FIGHTS = _CLOCK + """, close AS (
  SELECT a.event_id, a.driver_id AS driver_a, b.driver_id AS driver_b, a.lap_number, abs(a.elapsed_ms - b.elapsed_ms) AS apart,
         a.elapsed_ms <= b.elapsed_ms AS a_leads, least(a.elapsed_ms, b.elapsed_ms) AS low, greatest(a.elapsed_ms, b.elapsed_ms) AS high
  FROM clock a JOIN clock b ON a.event_id = b.event_id AND a.lap_number = b.lap_number AND a.driver_id < b.driver_id
  WHERE abs(a.elapsed_ms - b.elapsed_ms) <= 1000),
marked AS (
  SELECT *, lag(lap_number) OVER w = lap_number - 1 AND lag(a_leads) OVER w <> a_leads AS swapped,
         lap_number - row_number() OVER w AS spell
  FROM close WINDOW w AS (PARTITION BY event_id, driver_a, driver_b ORDER BY lap_number)),
spells AS (
  SELECT event_id, driver_a, driver_b, min(lap_number) AS first_lap, max(lap_number) AS last_lap, min(apart) AS closest_ms,
         count(*) FILTER (WHERE swapped) AS swaps, arg_min(low, lap_number) AS start_ms, arg_max(high, lap_number) AS end_ms
  FROM marked GROUP BY event_id, driver_a, driver_b, spell)
SELECT s.*, (SELECT count(*) - 1 FROM spells o
             WHERE o.event_id = s.event_id AND o.start_ms <= s.end_ms AND o.end_ms >= s.start_ms) AS other_fights
FROM spells s"""

STINT_SURVIVAL = with_ctes(RACES, RACE_LAPS_CTE) + """, set_laps AS (
  SELECT event_id, driver_id, CAST(lap_number AS INTEGER) AS lap_number, compound, CAST(stint AS INTEGER) AS stint FROM versions
  WHERE version = 1 AND stint IS NOT NULL AND lower(CAST(stint AS VARCHAR)) NOT IN ('nan', '-nan')),
sets AS (
  SELECT event_id, driver_id, stint, max(lap_number) - min(lap_number) + 1 AS n,
         arg_min(compound, lap_number) FILTER (WHERE compound IS NOT NULL) AS compound,
         max(stint) OVER (PARTITION BY event_id, driver_id) > stint AS changed
  FROM set_laps GROUP BY event_id, driver_id, stint),
lengths AS (
  SELECT series, compound, n, count(*) AS ended, count(*) FILTER (WHERE changed) AS changed
  FROM sets JOIN races USING (event_id) WHERE compound IS NOT NULL GROUP BY series, compound, n),
risk AS (
  SELECT *, CAST(sum(ended) OVER (PARTITION BY series, compound ORDER BY n DESC) AS BIGINT) AS at_risk FROM lengths)
SELECT series, compound, n, at_risk, changed,
       product(1 - changed / at_risk) OVER (PARTITION BY series, compound ORDER BY n) AS survival
FROM risk"""

LAPS_AS_KNOWN = """WITH cleaned AS (
  SELECT * REPLACE (CASE WHEN lower(CAST(lap_number AS VARCHAR)) NOT IN ('nan', '-nan') THEN lap_number END AS lap_number,
                    CASE WHEN lower(CAST(position AS VARCHAR)) NOT IN ('nan', '-nan') THEN position END AS position)
  FROM laps),
chosen AS (
  SELECT * FROM cleaned WHERE lap_number IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY event_id, session, driver_id, lap_number, recorded_at
    ORDER BY lap_time_ms DESC NULLS LAST, position DESC NULLS LAST, car_number DESC NULLS LAST, driver_code DESC NULLS LAST,
             stint DESC NULLS LAST, compound DESC NULLS LAST, tyre_life DESC NULLS LAST, pit_in DESC NULLS LAST,
             pit_out DESC NULLS LAST, track_status DESC NULLS LAST, deleted DESC NULLS LAST) = 1)
SELECT event_id, session, driver_id, CAST(lap_number AS INTEGER) AS lap_number, CAST(row_number() OVER w AS INTEGER) AS version,
       car_number, driver_code, CASE WHEN lower(CAST(stint AS VARCHAR)) NOT IN ('nan', '-nan') THEN stint END AS stint, compound,
       CASE WHEN lower(CAST(tyre_life AS VARCHAR)) NOT IN ('nan', '-nan') THEN tyre_life END AS tyre_life, lap_time_ms, position,
       pit_in, pit_out, track_status, deleted, recorded_at AS valid_from, lead(recorded_at) OVER w AS valid_to
FROM chosen WINDOW w AS (PARTITION BY event_id, session, driver_id, lap_number ORDER BY recorded_at)"""

SEASON_CUBE_EXACT = with_ctes(RACES, RACE_LAPS_CTE) + """SELECT
       concat_ws('+', CASE WHEN grouping(c.series) = 0 THEN 'series' END, CASE WHEN grouping(c.year) = 0 THEN 'year' END,
                 CASE WHEN grouping(c.circuit) = 0 THEN 'circuit' END, CASE WHEN grouping(l.compound) = 0 THEN 'compound' END) AS mix,
       c.series, c.year, c.circuit, l.compound, count(*) AS laps, count(DISTINCT l.driver_id) AS drivers
FROM race_laps l JOIN calendar c USING (event_id) GROUP BY CUBE (c.series, c.year, c.circuit, l.compound)
HAVING count(*) > 0"""

# Query name to the statement giving its result with default parameters.
BY_QUERY = {
    "race_calendar": RACE_CALENDAR,
    "calendar_exclusions": CALENDAR_EXCLUSIONS,
    "pending_races": PENDING_RACES_NONE_STORED,
    "race_laps": RACE_LAPS,
    "stint_summary": STINT_SUMMARY,
    "ingest_stints": STINT_SUMMARY,
    "compound_runs": COMPOUND_RUNS,
    "strategy_mix": STRATEGY_MIX,
    "pit_stop_summary": PIT_STOP_SUMMARY,
    "race_results_lap_order": RACE_RESULTS_LAP_ORDER,
    "driver_compound_share": DRIVER_COMPOUND_SHARE,
    "stint_length_profile": STINT_LENGTH_PROFILE,
    "record_counts": RECORD_COUNTS,
    "compound_pace": COMPOUND_PACE,
    "fastest_laps": FASTEST_LAPS,
    "lap_leaders": LAP_LEADERS,
    "race_overview": RACE_OVERVIEW,
    "distinct_drivers_per_season": DISTINCT_DRIVERS_PER_SEASON_EXACT,
    "frequent_drivers_approx": FREQUENT_DRIVERS_EXACT,
    "driver_directory": DRIVER_DIRECTORY,
    "non_entrant_laps": NON_ENTRANT_LAPS,
    "non_starters": NON_STARTERS,
    "late_lap_corrections": LATE_LAP_CORRECTIONS_ONE_DAY,
    "lap_quality_report": LAP_QUALITY_REPORT,
    "driver_frequency": DRIVER_FREQUENCY,
    "top_drivers": TOP_DRIVERS,
    "scaling_stats": SCALING_STATS,
    "stint_features": STINT_FEATURES,
    "fitted_vocabulary": FITTED_VOCABULARY,
    "feature_order": FEATURE_ORDER,
    "race_results": RACE_RESULTS,
    "race_features": RACE_FEATURES,
    "compound_usage": COMPOUND_USAGE,
    "driver_flags": DRIVER_FLAGS,
    "driver_season_summary": DRIVER_SEASON_SUMMARY,
    "position_gain_leaders": POSITION_GAIN_LEADERS,
    "compound_position_change": COMPOUND_POSITION_CHANGE,
    "classification_report": CLASSIFICATION_REPORT,
    "holdout_split": HOLDOUT_SPLIT,
    "quarantine_races": QUARANTINE_RACES,
    "ingest_manual_sheets": MANUAL_STINTS,
    "combined_stints": COMBINED_STINTS,
    "latest_entry_lists": LATEST_ENTRY_LISTS_NO_DEFAULT,
    "grid_positions": GRID_POSITIONS_NO_DEFAULT,
    "entry_list_issues": ENTRY_LIST_ISSUES,
    "gap_to_car_ahead": GAP_TO_CAR_AHEAD,
    "live_race_order": LIVE_RACE_ORDER,
    "close_fights": CLOSE_FIGHTS,
    "stint_survival": STINT_SURVIVAL,
    "laps_as_known": LAPS_AS_KNOWN,
    "season_cube": SEASON_CUBE_EXACT,
}
