"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant reads the tables `day_records`, `deliveries` and `stations` registered as views and
computes one job's result by a plain, row-at-a-time definition: correlated subqueries, global
windows and explicit ranks, written for clarity rather than speed. The test suite runs them
through DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from stationcast.spec import FIELD_CODES, MEASURES

# ASCII white space as a DuckDB string expression: space, tab, LF, VT, FF, CR.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUM = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_LAGS = ", ".join(["LagDate"] + [f"Lag{m}" for m in MEASURES])
_FORECAST_COLS = "Date, STN, " + _LAGS + ", RH"


def _trim(c: str) -> str:
    return f"trim({c}, {_WS})"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_trim(c)}, {_NUM}) THEN CAST({_trim(c)} AS DOUBLE) END"


def _day(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_trim(c)}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({_trim(c)}, '%Y%m%d') AS DATE) END")


_TYPED_SELECT = ",\n       ".join(
    ["file_id", "line_no", f"NULLIF({_trim('STN')}, '') AS STN", f"{_day('Date')} AS Date"]
    + [f"{_num(m)} AS {m}" for m in MEASURES]
)

_MEASURE_LIST = ", ".join(MEASURES)
_MASKED_MEASURES = ", ".join(m if m != "RH" else "CASE WHEN RH >= 0 THEN RH END AS RH" for m in MEASURES)

# CTE pieces shared by the statements below.
_TYPED_CTE = f"""typed AS (
  SELECT * FROM (
    SELECT {_TYPED_SELECT}
    FROM day_records) t
  WHERE STN IS NOT NULL AND Date IS NOT NULL
)"""

_MASKED_CTE = f"""{_TYPED_CTE},
masked AS (
  SELECT file_id, line_no, STN, Date, {_MASKED_MEASURES} FROM typed
)"""


def _current_cte(as_of: str | None = None) -> str:
    cond = "" if as_of is None else f"WHERE d.issued IS NULL OR d.issued <= TIMESTAMP '{as_of}'"
    return f"""{_MASKED_CTE},
ranked AS (
  SELECT m.*, ROW_NUMBER() OVER (
           PARTITION BY m.STN, m.Date
           ORDER BY (d.issued IS NOT NULL) DESC, d.issued DESC, m.file_id DESC, m.line_no DESC) AS rn
  FROM masked m LEFT JOIN deliveries d ON d.file_id = m.file_id
  {cond}
),
cur AS (
  SELECT STN, Date, {_MEASURE_LIST}, file_id, line_no FROM ranked WHERE rn = 1
)"""


_LAG_SELECT = ", ".join(
    ["lag(Date) OVER w AS LagDate"] + [f"lag({m}) OVER w AS Lag{m}" for m in MEASURES]
)

_LAGGED_CTE = f"""{_current_cte()},
lagged AS (
  SELECT STN, Date, {_MEASURE_LIST}, {_LAG_SELECT}
  FROM cur WINDOW w AS (PARTITION BY STN ORDER BY Date)
),
complete AS (
  SELECT * FROM lagged
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ['STN', 'Date', *MEASURES, 'LagDate', *[f'Lag{m}' for m in MEASURES]])}
),
supervised AS (
  SELECT {_FORECAST_COLS} FROM complete
)"""

_SPLIT_CTE = f"""{_LAGGED_CTE},
split AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('42|' || STN || '|' || CAST(Date AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000
                 THEN 'train' ELSE 'test' END AS split
  FROM supervised
),
train AS (SELECT * FROM split WHERE split = 'train')"""

_CUTS_CTE = f"""{_SPLIT_CTE},
counts AS (SELECT RH, count(*) AS c FROM train GROUP BY RH),
cum AS (SELECT RH, SUM(c) OVER (ORDER BY RH) AS cum, SUM(c) OVER () AS n FROM counts),
cuts AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY cut) AS INTEGER) AS cut_index, cut FROM (
    SELECT DISTINCT (SELECT CAST(min(RH) AS DOUBLE) FROM cum WHERE cum * 3 >= j * n) AS cut
    FROM range(1, 3) r(j)) x
)"""

_PERSISTENCE_CTE = f"""{_LAGGED_CTE},
scored AS (
  SELECT STN, CASE WHEN RH < 0.1 THEN 0.0 ELSE 1.0 END AS l,
              CASE WHEN LagRH < 0.1 THEN 0.0 ELSE 1.0 END AS p
  FROM supervised
),
per_class AS (
  SELECT c, (SELECT count(*) FROM scored WHERE l = c) AS n_c,
            (SELECT count(*) FROM scored WHERE p = c) AS p_c,
            (SELECT count(*) FROM scored WHERE l = c AND p = c) AS tp_c
  FROM (SELECT DISTINCT l AS c FROM scored) k
),
total AS (SELECT count(*) AS n FROM scored),
-- sum over label classes c of (n_c / N) * R_c, with R_c = tp_c / n_c, is sum tp_c / N exactly.
persistence AS (
  SELECT SUM(2.0 * tp_c / (n_c + p_c) * n_c) / ANY_VALUE(n) AS f1,
         SUM(tp_c) / ANY_VALUE(n) AS accuracy,
         SUM(n_c * CASE WHEN p_c = 0 THEN 0.0 ELSE tp_c / p_c END) / ANY_VALUE(n) AS weighted_precision,
         SUM(tp_c) / ANY_VALUE(n) AS weighted_recall
  FROM per_class, total
)"""

_DISTINCT_VERSIONS_CTE = f"""{_TYPED_CTE},
versions AS (
  SELECT DISTINCT ON (t.file_id, t.line_no) t.*, d.issued
  FROM typed t LEFT JOIN deliveries d ON d.file_id = t.file_id
)"""

# --- ingest and typing -------------------------------------------------------------------------

RAW_RECORDS = f"SELECT file_id, line_no, {', '.join(FIELD_CODES)} FROM day_records"

DAILY_TEXT_COLUMNS = (
    f"SELECT file_id, line_no, STN, Date, {_MEASURE_LIST} FROM day_records"
)

_WIDTH = "CASE " + " ".join(
    f"WHEN {c} IS NOT NULL THEN {i}" for i, c in reversed(list(enumerate(FIELD_CODES, start=1)))
) + " ELSE 0 END"

FILE_LAYOUT_CHECK = f"""
WITH w AS (SELECT file_id, line_no, {_WIDTH} AS width FROM day_records)
SELECT file_id, count(*) AS n_records, count(*) FILTER (WHERE width < 41) AS n_short,
       CAST(arg_min(width, line_no) AS INTEGER) AS first_width,
       arg_min(width, line_no) = 41 AS ok
FROM w GROUP BY file_id
"""

TYPED_RECORDS = f"WITH {_TYPED_CTE} SELECT * FROM typed"

MASKED_RECORDS = f"WITH {_MASKED_CTE} SELECT * FROM masked"

_MALFORMED = " OR ".join(
    f"(length({_trim(m)}) > 0 AND NOT regexp_full_match({_trim(m)}, {_NUM}))" for m in MEASURES
)

REJECTED_RECORDS = f"""
WITH codes AS (SELECT DISTINCT NULLIF({_trim('stn')}, '') AS code FROM stations),
r AS (
  SELECT file_id, line_no,
    CASE WHEN NULLIF({_trim('STN')}, '') IS NULL THEN 'bad_station'
         WHEN ({_day('Date')}) IS NULL THEN 'bad_date'
         WHEN EV24 IS NULL THEN 'short_record'
         WHEN coalesce({_MALFORMED}, false) THEN 'malformed_value'
         WHEN {_trim('STN')} NOT IN (SELECT code FROM codes WHERE code IS NOT NULL) THEN 'unknown_station'
    END AS reason
  FROM day_records
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# --- versions ----------------------------------------------------------------------------------

CURRENT_STATION_DAYS = f"WITH {_current_cte()} SELECT * FROM cur"

STATION_DAYS_AS_OF_2016 = f"WITH {_current_cte('2016-01-01 00:00:00')} SELECT * FROM cur"

STATION_DAY_VERSION_HISTORY = f"""
WITH {_DISTINCT_VERSIONS_CTE},
o AS (
  SELECT STN, Date, file_id, line_no, issued,
         ROW_NUMBER() OVER w AS version_no,
         lead(issued) OVER w AS next_issued,
         lead(file_id) OVER w AS next_file
  FROM versions
  WINDOW w AS (PARTITION BY STN, Date ORDER BY (issued IS NOT NULL), issued, file_id, line_no)
)
SELECT STN, Date, CAST(version_no AS INTEGER) AS version_no, file_id, line_no,
       CAST(issued AS TIMESTAMP) AS valid_from, CAST(next_issued AS TIMESTAMP) AS valid_to,
       next_file IS NULL AS is_current
FROM o
"""

_DIFFER = " OR ".join(
    f"count(DISTINCT {m}) > 1 OR (count({m}) > 0 AND count({m}) < count(*))" for m in MEASURES
)

REDELIVERED_STATION_DAYS = f"""
WITH {_DISTINCT_VERSIONS_CTE}
SELECT STN, Date, count(*) AS n_versions, count(DISTINCT file_id) AS n_files, ({_DIFFER}) AS differ
FROM versions GROUP BY STN, Date HAVING count(*) >= 2
"""

_CHANGED_VALUES = " + ".join(
    f"CASE WHEN m.{m} IS NOT DISTINCT FROM p.{m} THEN 0 ELSE 1 END" for m in MEASURES
)

CORRECTION_FILE_IMPACT = f"""
WITH {_DISTINCT_VERSIONS_CTE},
o AS (
  SELECT *, lag(file_id) OVER w AS prev_file_id, lag(line_no) OVER w AS prev_line_no
  FROM versions
  WINDOW w AS (PARTITION BY STN, Date ORDER BY (issued IS NOT NULL), issued, file_id, line_no)
),
mine AS (SELECT o.* FROM o JOIN deliveries d ON d.file_id = o.file_id WHERE d.kind = 'correction'),
cmp AS (
  SELECT m.file_id, m.prev_file_id IS NULL AS is_new, ({_CHANGED_VALUES}) AS changed
  FROM mine m LEFT JOIN versions p ON p.file_id = m.prev_file_id AND p.line_no = m.prev_line_no
)
SELECT file_id, count(*) AS n_station_days, count(*) FILTER (WHERE is_new) AS n_new,
       count(*) FILTER (WHERE NOT is_new AND changed > 0) AS n_changed,
       CAST(SUM(CASE WHEN is_new THEN 0 ELSE changed END) AS BIGINT) AS n_values_changed
FROM cmp GROUP BY file_id
"""

# --- supervised table --------------------------------------------------------------------------

STATION_LAGS = f"WITH {_LAGGED_CTE} SELECT * FROM lagged"

COMPLETE_LAGGED_ROWS = f"WITH {_LAGGED_CTE} SELECT * FROM complete"

SUPERVISED_TABLE = f"WITH {_LAGGED_CTE} SELECT * FROM supervised"

_TRAILING_MEANS = ", ".join(
    f"avg(c.{m}) FILTER (WHERE c.Date > s.LagDate - {n}) AS LagMean{n}{m}" for n in (3, 7) for m in MEASURES
)
SUPERVISED_WITH_TRAILING_MEANS = f"""WITH {_LAGGED_CTE}
SELECT s.*, {_TRAILING_MEANS}
FROM supervised s JOIN cur c ON c.STN = s.STN AND c.Date BETWEEN s.LagDate - 6 AND s.LagDate
GROUP BY ALL"""

SUPERVISED_PREVIEW = f"WITH {_LAGGED_CTE} SELECT * FROM supervised ORDER BY STN, Date LIMIT 10"

LAG_GAPS = f"""WITH {_LAGGED_CTE}
SELECT STN, Date, LagDate, CAST(Date - LagDate AS INTEGER) AS gap_days
FROM supervised WHERE Date - LagDate <> 1"""

TRAIN_TEST_ROWS = f"WITH {_SPLIT_CTE} SELECT * FROM split"

EXACT_QUANTILE_CUTS = f"WITH {_CUTS_CTE} SELECT * FROM cuts"

TRAINING_CLASS_BOUNDS = f"""WITH {_CUTS_CTE},
bounds AS (
  SELECT 0.0 AS class, CAST(NULL AS DOUBLE) AS lower, (SELECT cut FROM cuts WHERE cut_index = 1) AS upper
  UNION ALL
  SELECT CAST(cut_index AS DOUBLE), cut, lead(cut) OVER (ORDER BY cut_index) FROM cuts
)
SELECT class, lower, upper,
       (SELECT count(*) FROM train WHERE (lower IS NULL OR RH >= lower) AND (upper IS NULL OR RH < upper)) AS n_train,
       (SELECT count(*) FROM train WHERE (lower IS NULL OR RH >= lower) AND (upper IS NULL OR RH < upper)) = 0 AS empty
FROM bounds"""

DRY_WET_LABELS = f"""WITH {_LAGGED_CTE}
SELECT STN, Date, RH, CASE WHEN RH < 0.1 THEN 0.0 ELSE 1.0 END AS WetDry FROM supervised"""

LAGGED_FEATURE_ARRAYS = f"""WITH {_LAGGED_CTE}
SELECT STN, Date, [{', '.join(f'Lag{m}' for m in MEASURES)}] AS features FROM supervised"""

DRY_WET_COUNTS = f"""WITH {_LAGGED_CTE}
SELECT CASE WHEN RH < 0.1 THEN 0.0 ELSE 1.0 END AS WetDry, count(*) AS n FROM supervised GROUP BY 1"""

PERSISTENCE_ACCURACY = f"WITH {_PERSISTENCE_CTE} SELECT accuracy FROM persistence"
PERSISTENCE_WEIGHTED_PRECISION = f"WITH {_PERSISTENCE_CTE} SELECT weighted_precision FROM persistence"
PERSISTENCE_WEIGHTED_RECALL = f"WITH {_PERSISTENCE_CTE} SELECT weighted_recall FROM persistence"
PERSISTENCE_WEIGHTED_F1 = f"WITH {_PERSISTENCE_CTE} SELECT f1 FROM persistence"
PERSISTENCE_METRICS = f"""WITH {_PERSISTENCE_CTE}
SELECT 'persistence' AS model, 'all' AS split, f1, accuracy, weighted_precision, weighted_recall FROM persistence"""

PERSISTENCE_BY_STATION = f"""WITH {_PERSISTENCE_CTE}
SELECT STN, count(*) AS n_rows, count(*) FILTER (WHERE l = 1.0) AS n_wet,
       avg(CASE WHEN l = p THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY STN"""

MONTHLY_PERSISTENCE = f"""WITH {_LAGGED_CTE},
m AS (SELECT month(Date) AS month, CASE WHEN RH < 0.1 THEN 0.0 ELSE 1.0 END AS l,
             CASE WHEN LagRH < 0.1 THEN 0.0 ELSE 1.0 END AS p FROM supervised)
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE l = 1.0) AS n_wet,
       avg(CASE WHEN l = p THEN 1.0 ELSE 0.0 END) AS accuracy
FROM m GROUP BY month"""

DRY_WET_TRANSITIONS = f"""WITH {_LAGGED_CTE},
t AS (SELECT STN, CASE WHEN LagRH < 0.1 THEN 0.0 ELSE 1.0 END AS from_class,
             CASE WHEN RH < 0.1 THEN 0.0 ELSE 1.0 END AS to_class
      FROM supervised WHERE Date - LagDate = 1),
c AS (SELECT STN, from_class, to_class, count(*) AS n FROM t GROUP BY ALL)
SELECT STN, from_class, to_class, n,
       n / (SELECT SUM(n) FROM c c2 WHERE c2.STN = c.STN AND c2.from_class = c.from_class) AS share
FROM c"""

YEARLY_MEASURE_DRIFT = f"""WITH {_current_cte()},
long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT STN, year(Date) AS year, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM cur WHERE {m} IS NOT NULL"
    for m in MEASURES
) + """
),
yearly AS (SELECT STN, measure, year, count(*) AS n, avg(value) AS mean FROM long GROUP BY ALL),
scored AS (
  SELECT *, CASE WHEN stddev_samp(mean) OVER s > 0
                 THEN (mean - avg(mean) OVER s) / stddev_samp(mean) OVER s END AS z,
         count(*) OVER s AS years
  FROM yearly WINDOW s AS (PARTITION BY STN, measure)
)
SELECT STN, measure, CAST(year AS INTEGER) AS year, n, mean, z,
       coalesce(abs(z) > 3 AND years >= 5, false) AS drift
FROM scored"""

# --- data quality ------------------------------------------------------------------------------

DELIVERY_DELAYS = f"""
WITH {_DISTINCT_VERSIONS_CTE},
d AS (SELECT STN, CAST(date_diff('day', Date, CAST(issued AS DATE)) AS INTEGER) AS d
      FROM versions WHERE issued IS NOT NULL),
c AS (SELECT STN, d, count(*) AS c FROM d GROUP BY STN, d),
cum AS (SELECT STN, d, c, SUM(c) OVER (PARTITION BY STN ORDER BY d) AS cum,
               SUM(c) OVER (PARTITION BY STN) AS n FROM c)
SELECT STN, CAST(ANY_VALUE(n) AS BIGINT) AS n_records,
       CAST(min(d) FILTER (WHERE cum * 2 >= n) AS INTEGER) AS median_days,
       CAST(max(d) AS INTEGER) AS max_days,
       CAST(coalesce(SUM(c) FILTER (WHERE d > 30), 0) AS BIGINT) AS n_late
FROM cum GROUP BY STN
"""

STATION_DAY_COVERAGE = f"""WITH {_current_cte()},
g AS (SELECT STN, Date, Date - lag(Date) OVER (PARTITION BY STN ORDER BY Date) - 1 AS gap FROM cur)
SELECT STN, min(Date) AS first_date, max(Date) AS last_date, count(*) AS n_days,
       CAST(coalesce(SUM(gap) FILTER (WHERE gap > 0), 0) AS BIGINT) AS n_missing,
       count(*) FILTER (WHERE gap > 0) AS n_gaps,
       CAST(coalesce(max(gap) FILTER (WHERE gap > 0), 0) AS INTEGER) AS longest_gap
FROM g GROUP BY STN"""

MEASURE_PRESENCE = f"""WITH {_current_cte()}
""" + "\nUNION ALL\n".join(
    f"SELECT STN, '{m}' AS measure, count(*) AS n_rows, count({m}) AS n_present FROM cur GROUP BY STN"
    for m in MEASURES
)

UNCATALOGUED_STATIONS = f"""
WITH r AS (SELECT NULLIF({_trim('STN')}, '') AS stn, file_id FROM day_records),
known AS (SELECT DISTINCT NULLIF({_trim('stn')}, '') AS stn FROM stations)
SELECT stn, count(*) AS n_records, count(DISTINCT file_id) AS n_files
FROM r WHERE stn IS NOT NULL AND stn NOT IN (SELECT stn FROM known WHERE stn IS NOT NULL)
GROUP BY stn"""

CATALOGUE_CONFLICTS = """
SELECT stn, count(*) AS n_listings,
       count(DISTINCT {'stn': stn, 'name': name, 'lon': lon, 'lat': lat, 'alt_m': alt_m, 'opened': opened}) AS n_distinct,
       count(DISTINCT lower(trim(nfc_normalize(name)))) AS n_names
FROM stations GROUP BY stn HAVING count(*) >= 2"""

OUT_OF_PERIOD_RECORDS = f"""
WITH r AS (SELECT file_id, {_day('Date')} AS day FROM day_records)
SELECT d.file_id, d.kind, count(*) AS n_records,
       count(*) FILTER (WHERE r.day < d.period_start OR r.day > d.period_end) AS n_outside
FROM r JOIN deliveries d ON d.file_id = r.file_id
WHERE r.day IS NOT NULL AND d.period_start IS NOT NULL AND d.period_end IS NOT NULL
GROUP BY d.file_id, d.kind"""

REPEATED_LANDINGS = """
SELECT file_id, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines
FROM day_records GROUP BY file_id HAVING count(*) > count(DISTINCT line_no)"""

OUT_OF_ORDER_RECORDS = f"""
WITH {_DISTINCT_VERSIONS_CTE},
s AS (
  SELECT STN, Date, max(Date) OVER (
           PARTITION BY STN ORDER BY (issued IS NOT NULL), issued, file_id, line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM versions
)
SELECT STN, count(*) AS n_records, count(*) FILTER (WHERE Date < latest) AS n_out_of_order,
       CAST(coalesce(max(latest - Date) FILTER (WHERE Date < latest), 0) AS INTEGER) AS max_behind_days
FROM s GROUP BY STN"""

_FILLED = [m for m in MEASURES if m != "RH"]

GAP_FILLED_SUPERVISED = f"""WITH {_current_cte()},
means AS (SELECT Date, {', '.join(f'avg({m}) AS mean_{m}' for m in _FILLED)} FROM cur GROUP BY Date),
filled AS (
  SELECT STN, Date, {', '.join(f'COALESCE({m}, mean_{m}) AS {m}' for m in _FILLED)}, RH,
         {' + '.join(f'CAST({m} IS NULL AND mean_{m} IS NOT NULL AS INTEGER)' for m in _FILLED)} AS n
  FROM cur JOIN means USING (Date)
),
lagged AS (SELECT *, {_LAG_SELECT}, lag(n) OVER w AS n_filled FROM filled WINDOW w AS (PARTITION BY STN ORDER BY Date))
SELECT {_FORECAST_COLS}, n_filled FROM lagged
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in [*MEASURES, 'LagDate', *[f'Lag{m}' for m in MEASURES]])}"""

WET_DRY_RUNS = f"""WITH {_current_cte()},
days AS (SELECT STN, Date, RH, CASE WHEN RH < 0.1 THEN 0.0 ELSE 1.0 END AS WetDry FROM cur WHERE RH IS NOT NULL),
runs AS (
  SELECT *, Date - CAST(ROW_NUMBER() OVER (PARTITION BY STN, WetDry ORDER BY Date) AS INTEGER) AS run FROM days
),
spells AS (
  SELECT STN, WetDry, min(Date) AS first_date, max(Date) AS last_date, count(*) AS n_days, sum(RH) AS total_rh
  FROM runs GROUP BY STN, WetDry, run
)
SELECT s.*, NOT EXISTS (SELECT 1 FROM days d WHERE d.STN = s.STN AND d.Date = s.first_date - 1)
         OR NOT EXISTS (SELECT 1 FROM days d WHERE d.STN = s.STN AND d.Date = s.last_date + 1) AS cut_off
FROM spells s"""

NEAREST_DELIVERED_VALUES = f"""WITH {_current_cte()},
cells AS (
  {' UNION ALL '.join(f"SELECT STN, Date, '{m}' AS measure, {m} AS value FROM cur" for m in _FILLED)}
),
places AS (
  SELECT STN, lat, lon FROM (
    SELECT {_trim('stn')} AS STN, lat, lon, ROW_NUMBER() OVER (PARTITION BY {_trim('stn')} ORDER BY lat, lon) AS k
    FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE k = 1
),
far AS (
  SELECT a.STN, b.STN AS donor, round(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))), 3) AS distance_km
  FROM places a JOIN places b ON a.STN <> b.STN
),
donors AS (
  SELECT g.STN, g.Date, g.measure, d.value, d.STN AS donor, far.distance_km,
         ROW_NUMBER() OVER (PARTITION BY g.STN, g.Date, g.measure ORDER BY far.distance_km, d.STN) AS k
  FROM cells g JOIN far ON far.STN = g.STN
  JOIN cells d ON d.STN = far.donor AND d.Date = g.Date AND d.measure = g.measure AND d.value IS NOT NULL
  WHERE g.value IS NULL
)
SELECT g.STN, g.Date, g.measure, r.value, r.donor, r.distance_km
FROM cells g LEFT JOIN donors r ON r.STN = g.STN AND r.Date = g.Date AND r.measure = g.measure AND r.k = 1
WHERE g.value IS NULL"""

_DELIVERED = FIELD_CODES[2:]

MEASURE_INFORMATION = f"""WITH typed AS (
  SELECT * FROM (
    SELECT file_id, line_no, NULLIF({_trim('STN')}, '') AS STN, {_day('Date')} AS Date,
           {', '.join(f'{_num(m)} AS {m}' for m in _DELIVERED)}
    FROM day_records) t
  WHERE STN IS NOT NULL AND Date IS NOT NULL
),
ranked AS (
  SELECT t.*, ROW_NUMBER() OVER (
           PARTITION BY t.STN, t.Date
           ORDER BY (d.issued IS NOT NULL) DESC, d.issued DESC, t.file_id DESC, t.line_no DESC) AS rn
  FROM typed t LEFT JOIN deliveries d ON d.file_id = t.file_id
),
cur AS (SELECT * REPLACE (CASE WHEN RH >= 0 THEN RH END AS RH) FROM ranked WHERE rn = 1),
days AS (
  SELECT RH AS today, {', '.join(f'lag({m}) OVER w AS {m}' for m in _DELIVERED)}
  FROM cur WINDOW w AS (PARTITION BY STN ORDER BY Date)
),
examples AS (
  SELECT * FROM (UNPIVOT days ON {', '.join(_DELIVERED)} INTO NAME measure VALUE before) u WHERE today IS NOT NULL
),
-- The cut j of k is the value at rank j * n / k, rounded up.
sorted AS (
  SELECT measure, list(today ORDER BY today) AS t, list(before ORDER BY before) AS b, count(*) AS n
  FROM examples GROUP BY measure
),
cuts AS (
  SELECT measure, n, list_distinct([t[(j * n + 2) // 3] for j in range(1, 3)]) AS t_cuts,
         list_distinct([b[(j * n + 9) // 10] for j in range(1, 10)]) AS b_cuts
  FROM sorted
),
labelled AS (
  SELECT e.measure, len([c for c in t_cuts if c <= today]) AS a, len([c for c in b_cuts if c <= before]) AS b, n
  FROM examples e JOIN cuts c ON c.measure = e.measure
),
shares AS (SELECT measure, a, b, count(*) / any_value(n) AS p FROM labelled GROUP BY measure, a, b),
parts AS (
  SELECT measure, p, SUM(p) OVER (PARTITION BY measure, a) AS pa, SUM(p) OVER (PARTITION BY measure, b) AS pb FROM shares
),
bits AS (SELECT measure, SUM(p * log2(p / (pa * pb))) AS information FROM parts GROUP BY measure)
SELECT f.code AS measure, f.description, COALESCE(c.n, 0) AS n_rows, i.information
FROM field_codes f LEFT JOIN cuts c ON c.measure = f.code LEFT JOIN bits i ON i.measure = f.code
WHERE f.position BETWEEN 3 AND 41"""
