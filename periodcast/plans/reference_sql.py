"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states in plain SQL what the query of the same name returns, over views
named after the tables (``period_feed``, ``daily_feed``, ``feed_deliveries``,
``quarter_actuals``). The test suite runs them with DuckDB and compares the Spark
results with them. They are specifications for testing, not part of the Spark jobs.
"""

from __future__ import annotations

DATE_RE = r"^\s*(\d{4}-\d{1,2}-\d{1,2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\s*$"
AMOUNT_RE = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"


def parse_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{DATE_RE}') THEN try_cast(regexp_extract({x}, '{DATE_RE}', 1) AS DATE) END)"


def parse_amount(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{AMOUNT_RE}') "
        f"THEN try_cast(regexp_extract({x}, '{AMOUNT_RE}', 1) AS DOUBLE) END)"
    )


def rank_of(x: str) -> str:
    return (
        f"(CASE {x} WHEN 'Week' THEN 0 WHEN 'Month' THEN 1 WHEN 'Quarter' THEN 2 WHEN 'Year' THEN 3 "
        f"WHEN 'Mid-month' THEN 4 WHEN 'Custom Quarter' THEN 5 ELSE 999 END)"
    )


LISTED = "('Day', 'Week', 'Month', 'Mid-month', 'Quarter', 'Custom Quarter', 'Year')"

def _preferred(src: str) -> str:
    return f"""
pref_ranked AS (
  SELECT DISTINCT TICKER, INDEXNAME, DURATION, CAST({rank_of('DURATION')} AS INTEGER) AS duration_rank
  FROM {src}),
pref AS (
  SELECT TICKER, INDEXNAME, DURATION, duration_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY TICKER, INDEXNAME
                                 ORDER BY duration_rank, DURATION NULLS FIRST) AS rn
    FROM pref_ranked) WHERE rn = 1)"""


_PREFERRED = _preferred("period_feed")


def _spans(src: str) -> str:
    return f"""{_preferred(src)},
conv_rows AS (
  SELECT f.TICKER, f.INDEXNAME, {parse_date('f.PERIODEND')} AS d,
         {parse_amount('f.VALUE')} AS v, {parse_amount('f.CUMULATIVEVALUE')} AS c
  FROM {src} f JOIN pref p
    ON f.TICKER = p.TICKER AND f.INDEXNAME = p.INDEXNAME AND f.DURATION = p.DURATION),
conv_lagged AS (
  SELECT *, lag(d) OVER w AS pd, lag(c) OVER w AS pc
  FROM conv_rows WHERE d IS NOT NULL
  WINDOW w AS (PARTITION BY TICKER, INDEXNAME ORDER BY d, v NULLS FIRST, c NULLS FIRST)),
spans AS (
  SELECT TICKER, INDEXNAME, d AS PERIODEND_DATE, pd AS span_start, CAST(d - 1 AS DATE) AS span_end,
         CAST(greatest(d - pd, 1) AS INTEGER) AS days_in_period, coalesce(pc, 0.0) AS prev_cum, v AS VALUE
  FROM conv_lagged WHERE pd IS NOT NULL),
spread AS (
  SELECT TICKER, INDEXNAME, DAY_DATE, VALUE / days_in_period AS VALUE,
         prev_cum + ((DAY_DATE - span_start) + 1) * (VALUE / days_in_period) AS CUMULATIVEVALUE
  FROM (SELECT *, CAST(unnest(generate_series(CAST(least(span_start, span_end) AS TIMESTAMP),
                                              CAST(greatest(span_start, span_end) AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS DATE) AS DAY_DATE
        FROM spans)),
converted AS (
  SELECT TICKER, 'Day' AS DURATION, strftime(DAY_DATE, '%Y-%m-%d') AS PERIODEND, INDEXNAME,
         VALUE, CUMULATIVEVALUE, CAST(NULL AS VARCHAR) AS COMMENT, CAST(NULL AS TIMESTAMPTZ) AS RELEASEDDATE,
         CAST(NULL AS DOUBLE) AS YOYCHANGE, CAST(NULL AS VARCHAR) AS INDEXHEALTH, DAY_DATE
  FROM spread)"""


_SPANS = _spans("period_feed")

CADENCE_RANK = f"""
SELECT DISTINCT TICKER, INDEXNAME, DURATION, CAST({rank_of('DURATION')} AS INTEGER) AS duration_rank
FROM period_feed"""

PREFERRED_CADENCE = f"""WITH {_PREFERRED}
SELECT TICKER, INDEXNAME, DURATION, duration_rank FROM pref"""

CADENCE_FILTER = f"""WITH {_PREFERRED}
SELECT f.* FROM period_feed f
WHERE EXISTS (SELECT 1 FROM pref p
              WHERE p.TICKER = f.TICKER AND p.INDEXNAME = f.INDEXNAME AND p.DURATION = f.DURATION)"""

FEED_NORMALIZE = f"""
SELECT TICKER, DURATION, PERIODEND, INDEXNAME, {parse_amount('VALUE')} AS VALUE,
       {parse_amount('CUMULATIVEVALUE')} AS CUMULATIVEVALUE, COMMENT, RELEASEDDATE, YOYCHANGE,
       INDEXHEALTH, {parse_date('PERIODEND')} AS PERIODEND_DATE
FROM period_feed"""

DAILY_FEED_LOAD = f"""
SELECT *, {parse_date('PERIODEND')} AS DAY_DATE FROM daily_feed WHERE DURATION = 'Day'"""

PERIOD_SPANS = f"""WITH {_SPANS}
SELECT TICKER, INDEXNAME, PERIODEND_DATE, span_start, span_end, days_in_period, prev_cum, VALUE FROM spans"""

DAILY_SPREAD = f"""WITH {_SPANS}
SELECT TICKER, INDEXNAME, DAY_DATE, VALUE, CUMULATIVEVALUE FROM spread"""

DAILY_CONVERSION = f"""WITH {_SPANS}
SELECT * EXCLUDE (DAY_DATE) FROM converted"""

FEED_UNION = f"""WITH {_SPANS}
SELECT TICKER, DURATION, PERIODEND, INDEXNAME, {parse_amount('VALUE')} AS VALUE,
       {parse_amount('CUMULATIVEVALUE')} AS CUMULATIVEVALUE, COMMENT, RELEASEDDATE, YOYCHANGE, INDEXHEALTH
FROM period_feed
UNION ALL
SELECT * EXCLUDE (DAY_DATE) FROM converted"""

CUMULATIVE_SERIES = """
SELECT PERIODEND, CUMULATIVEVALUE, concat_ws('-', TICKER, INDEXNAME) AS ticker_index
FROM daily_feed WHERE DURATION = 'Day'"""

CUMULATIVE_CHART_SERIES = f"""WITH {_SPANS}
SELECT PERIODEND, {parse_amount('CUMULATIVEVALUE')} AS CUMULATIVEVALUE,
       concat_ws('-', TICKER, INDEXNAME) AS ticker_index
FROM period_feed WHERE DURATION = 'Day'
UNION ALL
SELECT PERIODEND, CUMULATIVEVALUE, concat_ws('-', TICKER, INDEXNAME) FROM converted"""


def _metrics(source: str) -> str:
    """Quarter metrics CTEs over a loaded day-level relation named ``source``."""
    return f"""
cal AS (
  SELECT *, CAST(date_trunc('quarter', DAY_DATE) AS DATE) AS quarter_start,
         CAST(date_trunc('quarter', DAY_DATE) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
  FROM {source}),
cal2 AS (SELECT *, CAST(quarter_end - quarter_start + 1 AS INTEGER) AS days_in_quarter FROM cal),
metrics AS (
  SELECT *,
    CAST(row_number() OVER w AS INTEGER) AS day_of_quarter,
    sum(VALUE) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quarter_to_date_value,
    CASE WHEN TICKER IS NOT NULL AND INDEXNAME IS NOT NULL AND DAY_DATE IS NOT NULL
         THEN sum(VALUE) OVER (PARTITION BY TICKER, INDEXNAME, quarter_start) END AS quarter_total
  FROM cal2
  WINDOW w AS (PARTITION BY TICKER, INDEXNAME, quarter_start
               ORDER BY DAY_DATE NULLS FIRST, VALUE NULLS FIRST, CUMULATIVEVALUE NULLS FIRST,
                        PERIODEND NULLS FIRST, DURATION NULLS FIRST, RELEASEDDATE NULLS FIRST,
                        YOYCHANGE NULLS FIRST, INDEXHEALTH NULLS FIRST, COMMENT NULLS FIRST)),
metrics2 AS (
  SELECT *, CASE WHEN quarter_total <> 0 THEN quarter_to_date_value / quarter_total END AS quarter_proportion
  FROM metrics),
curve AS (
  SELECT TICKER, INDEXNAME, day_of_quarter, avg(quarter_proportion) AS avg_cum_prop,
         count(quarter_start) AS num_quarters
  FROM metrics2 WHERE TICKER IS NOT NULL AND INDEXNAME IS NOT NULL
  GROUP BY TICKER, INDEXNAME, day_of_quarter)"""


_PRIOR_CURVE = """,
pcurve AS (
  SELECT m.TICKER, m.INDEXNAME, m.quarter_start, m.day_of_quarter,
         avg(e.quarter_proportion) AS avg_cum_prop, count(e.quarter_start) AS num_quarters
  FROM metrics2 m LEFT JOIN metrics2 e
    ON e.TICKER = m.TICKER AND e.INDEXNAME = m.INDEXNAME AND e.day_of_quarter = m.day_of_quarter
   AND quarter(e.quarter_start) = quarter(m.quarter_start) AND e.quarter_start < m.quarter_start
  WHERE m.TICKER IS NOT NULL AND m.INDEXNAME IS NOT NULL AND m.quarter_start IS NOT NULL
  GROUP BY m.TICKER, m.INDEXNAME, m.quarter_start, m.day_of_quarter)"""


def _timeline(weight: str = "0.7", curve: str = "all") -> str:
    w = f"CAST({weight} AS DOUBLE)"
    if curve == "all":
        attach = """FROM metrics2 m LEFT JOIN curve c
    ON m.TICKER = c.TICKER AND m.INDEXNAME = c.INDEXNAME AND m.day_of_quarter = c.day_of_quarter"""
        prefix = ""
    else:
        attach = """FROM metrics2 m LEFT JOIN pcurve c
    ON m.TICKER = c.TICKER AND m.INDEXNAME = c.INDEXNAME AND m.quarter_start = c.quarter_start
   AND m.day_of_quarter = c.day_of_quarter"""
        prefix = _PRIOR_CURVE
    return f"""{prefix},
tl0 AS (
  SELECT m.*, c.avg_cum_prop, c.num_quarters,
         m.quarter_to_date_value / m.day_of_quarter * m.days_in_quarter AS simple_forecast,
         CASE WHEN c.avg_cum_prop > 0 THEN m.quarter_to_date_value / c.avg_cum_prop END AS seasonal_forecast
  {attach}),
tl1 AS (
  SELECT *, CASE WHEN seasonal_forecast IS NOT NULL
                 THEN {w} * simple_forecast + (1 - {w}) * seasonal_forecast
                 ELSE simple_forecast END AS hybrid_forecast
  FROM tl0),
timeline AS (
  SELECT *, CUMULATIVEVALUE - quarter_to_date_value + hybrid_forecast AS forecast_cumulativevalue,
         DAY_DATE AS AS_OF_DATE, DAY_DATE >= CAST(quarter_start + INTERVAL 2 MONTH AS DATE) AS is_mid_quarter,
         CASE WHEN quarter_total <> 0 THEN (hybrid_forecast - quarter_total) / quarter_total END
           AS forecast_error_pct
  FROM tl1),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TICKER, INDEXNAME, quarter_start ORDER BY day_of_quarter) AS rn
    FROM timeline WHERE DAY_DATE IS NOT NULL AND is_mid_quarter) WHERE rn = 1),
report AS (
  SELECT TICKER, 'Est. Quarter' AS DURATION, strftime(quarter_end, '%Y-%m-%d') AS PERIODEND, INDEXNAME,
         hybrid_forecast AS FORECAST_VALUE, quarter_total AS ORIGINAL_VALUE,
         forecast_cumulativevalue AS FORECAST_CUMULATIVEVALUE, CUMULATIVEVALUE AS ORIGINAL_CUMULATIVEVALUE,
         'QTD Forecast' AS COMMENT, round(forecast_error_pct, 4) AS FORECAST_ERROR_PERCENTAGE,
         RELEASEDDATE, YOYCHANGE, INDEXHEALTH, forecast_error_pct, simple_forecast, seasonal_forecast,
         quarter_total, quarter_start, quarter_end, day_of_quarter, AS_OF_DATE
  FROM snap)"""


_LOADED = f"""loaded AS (SELECT *, {parse_date('PERIODEND')} AS DAY_DATE FROM daily_feed WHERE DURATION = 'Day'),"""
_DAILY_TL = f"WITH {_LOADED}{_metrics('loaded')}{_timeline()}"
_FEED_TL = f"WITH {_SPANS},{_metrics('converted')}{_timeline()}"
_KEYED = "TICKER, INDEXNAME, quarter_start, day_of_quarter"

QUARTER_TO_DATE = f"""{_DAILY_TL}
SELECT TICKER, INDEXNAME, DAY_DATE, quarter_start, quarter_end, days_in_quarter, day_of_quarter,
       quarter_to_date_value FROM metrics2"""

QUARTER_TOTALS = f"""{_DAILY_TL}
SELECT TICKER, INDEXNAME, quarter_start, quarter_end, days_in_quarter, sum(VALUE) AS quarter_total,
       count(*) AS day_rows
FROM cal2 WHERE TICKER IS NOT NULL AND INDEXNAME IS NOT NULL AND DAY_DATE IS NOT NULL
GROUP BY TICKER, INDEXNAME, quarter_start, quarter_end, days_in_quarter"""

QUARTER_PROPORTION = f"""{_DAILY_TL}
SELECT {_KEYED}, quarter_total, quarter_proportion FROM metrics2"""

SEASONAL_CURVE = f"""{_DAILY_TL}
SELECT * FROM curve"""

RUN_RATE_FORECAST = f"""{_DAILY_TL}
SELECT {_KEYED}, simple_forecast FROM timeline"""

SEASONAL_FORECAST = f"""{_DAILY_TL}
SELECT {_KEYED}, avg_cum_prop, seasonal_forecast FROM timeline"""

HYBRID_FORECAST = f"""{_DAILY_TL}
SELECT {_KEYED}, hybrid_forecast FROM timeline"""

CUMULATIVE_FORECAST = f"""{_DAILY_TL}
SELECT {_KEYED}, forecast_cumulativevalue FROM timeline"""

FORECAST_ERROR = f"""{_DAILY_TL}
SELECT {_KEYED}, forecast_error_pct FROM timeline"""

FORECAST_TIMELINE = f"""{_DAILY_TL}
SELECT TICKER, DURATION, PERIODEND, INDEXNAME, VALUE, CUMULATIVEVALUE, COMMENT, RELEASEDDATE, YOYCHANGE,
       INDEXHEALTH, DAY_DATE, quarter_start, quarter_end, days_in_quarter, day_of_quarter,
       quarter_to_date_value, quarter_total, quarter_proportion, avg_cum_prop, num_quarters,
       simple_forecast, seasonal_forecast, hybrid_forecast, forecast_cumulativevalue, AS_OF_DATE,
       is_mid_quarter, forecast_error_pct
FROM timeline"""

MID_QUARTER_SNAPSHOT = f"""{_DAILY_TL}
SELECT TICKER, INDEXNAME, quarter_start, DAY_DATE AS AS_OF_DATE, day_of_quarter FROM snap"""

_REPORT_COLS = """TICKER, DURATION, PERIODEND, INDEXNAME, FORECAST_VALUE, ORIGINAL_VALUE,
       FORECAST_CUMULATIVEVALUE, ORIGINAL_CUMULATIVEVALUE, COMMENT, FORECAST_ERROR_PERCENTAGE,
       RELEASEDDATE, YOYCHANGE, INDEXHEALTH"""

QUARTERLY_FORECAST_REPORT = f"""{_DAILY_TL}
SELECT {_REPORT_COLS} FROM report"""

FEED_TO_FORECAST_REPORT = f"""{_FEED_TL}
SELECT {_REPORT_COLS} FROM report"""

_RAW = "TICKER, DURATION, PERIODEND, INDEXNAME, VALUE, CUMULATIVEVALUE, COMMENT, RELEASEDDATE, YOYCHANGE, INDEXHEALTH"
_KEYS_OK = "TICKER IS NOT NULL AND INDEXNAME IS NOT NULL"
_REASON = f"""CASE WHEN TICKER IS NULL OR INDEXNAME IS NULL THEN 'null_key'
     WHEN DURATION IS NULL OR DURATION NOT IN {LISTED} THEN 'bad_label'
     WHEN {parse_date('PERIODEND')} IS NULL THEN 'bad_date'
     WHEN {parse_amount('VALUE')} IS NULL THEN 'bad_value'
     WHEN {parse_amount('CUMULATIVEVALUE')} IS NULL THEN 'bad_level' END"""
_TYPED = f"""typed AS (
  SELECT TICKER, DURATION, PERIODEND, INDEXNAME, {parse_amount('VALUE')} AS v,
         {parse_amount('CUMULATIVEVALUE')} AS c, {parse_date('PERIODEND')} AS d
  FROM period_feed)"""

FEED_QUARANTINE = f"""
WITH r AS (SELECT {_RAW}, {_REASON} AS reason FROM period_feed),
passing AS (SELECT *, row_number() OVER (PARTITION BY {_RAW}) AS rn FROM r WHERE reason IS NULL)
SELECT {_RAW}, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT {_RAW}, 'repeat' FROM passing WHERE rn > 1"""

FEED_VALIDATION_SUMMARY = f"""
WITH f AS (
  SELECT TICKER, INDEXNAME,
         TICKER IS NULL OR INDEXNAME IS NULL AS null_key,
         DURATION IS NULL OR DURATION NOT IN {LISTED} AS bad_label,
         {parse_date('PERIODEND')} IS NULL AS bad_date,
         {parse_amount('VALUE')} IS NULL AS bad_value,
         {parse_amount('CUMULATIVEVALUE')} IS NULL AS bad_level
  FROM period_feed),
copies AS (SELECT TICKER, INDEXNAME, count(*) AS n FROM period_feed GROUP BY ALL HAVING count(*) > 1),
copies2 AS (SELECT {_RAW}, count(*) AS n FROM period_feed GROUP BY {_RAW} HAVING count(*) > 1),
{_TYPED},
groups AS (
  SELECT TICKER, INDEXNAME, DURATION, d, count(*) AS n, count(DISTINCT (v, c)) AS versions
  FROM typed WHERE {_KEYS_OK} AND DURATION IN {LISTED} AND d IS NOT NULL
  GROUP BY TICKER, INDEXNAME, DURATION, d)
SELECT 'null_key' AS rule, count(*) FILTER (WHERE null_key) AS violation_rows,
       count(DISTINCT (TICKER, INDEXNAME)) FILTER (WHERE null_key AND {_KEYS_OK}) AS series FROM f
UNION ALL SELECT 'bad_label', count(*) FILTER (WHERE bad_label),
       count(DISTINCT (TICKER, INDEXNAME)) FILTER (WHERE bad_label AND {_KEYS_OK}) FROM f
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE bad_date),
       count(DISTINCT (TICKER, INDEXNAME)) FILTER (WHERE bad_date AND {_KEYS_OK}) FROM f
UNION ALL SELECT 'bad_value', count(*) FILTER (WHERE bad_value),
       count(DISTINCT (TICKER, INDEXNAME)) FILTER (WHERE bad_value AND {_KEYS_OK}) FROM f
UNION ALL SELECT 'bad_level', count(*) FILTER (WHERE bad_level),
       count(DISTINCT (TICKER, INDEXNAME)) FILTER (WHERE bad_level AND {_KEYS_OK}) FROM f
UNION ALL SELECT 'repeat', coalesce(sum(n - 1), 0),
       count(DISTINCT (TICKER, INDEXNAME)) FILTER (WHERE {_KEYS_OK}) FROM copies2
UNION ALL SELECT 'conflict', coalesce(sum(n) FILTER (WHERE versions > 1), 0),
       count(DISTINCT (TICKER, INDEXNAME)) FILTER (WHERE versions > 1) FROM groups"""

DUPLICATE_PERIOD_ENDS = f"""
WITH {_TYPED}
SELECT TICKER, INDEXNAME, DURATION, d AS PERIODEND_DATE, count(*) AS row_count,
       count(DISTINCT (v, c)) AS versions, min(v) AS min_value, max(v) AS max_value
FROM typed WHERE {_KEYS_OK} AND DURATION IS NOT NULL AND d IS NOT NULL
GROUP BY TICKER, INDEXNAME, DURATION, d HAVING count(*) >= 2"""

_LONGEST = """(CASE DURATION WHEN 'Day' THEN 1 WHEN 'Week' THEN 7 WHEN 'Month' THEN 31 WHEN 'Mid-month' THEN 31
     WHEN 'Quarter' THEN 92 WHEN 'Custom Quarter' THEN 92 WHEN 'Year' THEN 366 END)"""

PERIOD_GAPS = f"""
WITH {_TYPED},
dates AS (SELECT DISTINCT TICKER, INDEXNAME, DURATION, d FROM typed
          WHERE {_KEYS_OK} AND DURATION IN {LISTED} AND d IS NOT NULL),
paired AS (SELECT *, lag(d) OVER (PARTITION BY TICKER, INDEXNAME, DURATION ORDER BY d) AS prev_end FROM dates)
SELECT TICKER, INDEXNAME, DURATION, prev_end, d AS PERIODEND_DATE, CAST(d - prev_end AS INTEGER) AS days_between
FROM paired WHERE prev_end IS NOT NULL AND d - prev_end > {_LONGEST}"""

_UNIQUE_ROWS = f"""
distinct_rows AS (SELECT DISTINCT {_RAW} FROM period_feed),
urows AS (
  SELECT TICKER, INDEXNAME, DURATION, {parse_date('PERIODEND')} AS d, {parse_amount('VALUE')} AS v,
         {parse_amount('CUMULATIVEVALUE')} AS c
  FROM distinct_rows)"""

LEVEL_RECONCILIATION = f"""
WITH {_UNIQUE_ROWS},
kept AS (SELECT * FROM urows WHERE {_KEYS_OK} AND DURATION IN {LISTED} AND d IS NOT NULL AND v IS NOT NULL
         AND c IS NOT NULL),
single AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY TICKER, INDEXNAME, DURATION, d) AS held FROM kept)
           WHERE held = 1),
paired AS (SELECT *, lag(d) OVER w AS prev_end, lag(c) OVER w AS prev_level FROM single
           WINDOW w AS (PARTITION BY TICKER, INDEXNAME, DURATION ORDER BY d))
SELECT TICKER, INDEXNAME, DURATION, prev_end, d AS PERIODEND_DATE, prev_level, v AS VALUE, c AS CUMULATIVEVALUE,
       c - prev_level - v AS discrepancy
FROM paired WHERE prev_end IS NOT NULL AND abs(c - prev_level - v) > 0.02"""

CADENCE_CROSS_CHECK = f"""
WITH {_UNIQUE_ROWS},
rows AS (SELECT * FROM urows WHERE {_KEYS_OK} AND DURATION IN {LISTED} AND DURATION <> 'Day'
         AND d IS NOT NULL AND v IS NOT NULL),
labels AS (SELECT DISTINCT TICKER, INDEXNAME, DURATION, {rank_of('DURATION')} AS rk FROM rows),
pairs AS (SELECT f.TICKER, f.INDEXNAME, f.DURATION AS fine, c.DURATION AS coarse
          FROM labels f JOIN labels c ON f.TICKER = c.TICKER AND f.INDEXNAME = c.INDEXNAME WHERE f.rk < c.rk),
cdates AS (SELECT DISTINCT TICKER, INDEXNAME, DURATION, d FROM rows),
periods AS (SELECT TICKER, INDEXNAME, DURATION AS coarse,
                   lag(d) OVER (PARTITION BY TICKER, INDEXNAME, DURATION ORDER BY d) AS a, d AS b FROM cdates),
anchored AS (
  SELECT p.TICKER, p.INDEXNAME, pr.fine, p.coarse, p.a, p.b
  FROM periods p JOIN pairs pr ON p.TICKER = pr.TICKER AND p.INDEXNAME = pr.INDEXNAME AND p.coarse = pr.coarse
  WHERE p.a IS NOT NULL
    AND EXISTS (SELECT 1 FROM rows r WHERE r.TICKER = p.TICKER AND r.INDEXNAME = p.INDEXNAME
                AND r.DURATION = pr.fine AND r.d = p.a)
    AND EXISTS (SELECT 1 FROM rows r WHERE r.TICKER = p.TICKER AND r.INDEXNAME = p.INDEXNAME
                AND r.DURATION = pr.fine AND r.d = p.b)),
sums AS (
  SELECT a.TICKER, a.INDEXNAME, a.fine, a.coarse, a.b, sum(r.v) AS fine_sum, count(*) AS fine_rows
  FROM anchored a JOIN rows r ON r.TICKER = a.TICKER AND r.INDEXNAME = a.INDEXNAME AND r.DURATION = a.fine
   AND r.d > a.a AND r.d <= a.b
  GROUP BY a.TICKER, a.INDEXNAME, a.fine, a.coarse, a.b)
SELECT s.TICKER, s.INDEXNAME, s.fine, s.coarse, s.b AS PERIODEND_DATE, c.v AS coarse_value, s.fine_sum,
       s.fine_rows, s.fine_sum - c.v AS difference
FROM sums s JOIN rows c ON c.TICKER = s.TICKER AND c.INDEXNAME = s.INDEXNAME AND c.DURATION = s.coarse AND c.d = s.b"""

SERIES_PROFILE = f"""WITH {_SPANS},
stats AS (
  SELECT TICKER, INDEXNAME,
         coalesce(list_sort(array_agg(DISTINCT DURATION) FILTER (WHERE DURATION IS NOT NULL)), []) AS labels,
         count(*) AS feed_rows, count({parse_date('PERIODEND')}) AS dated_rows,
         min({parse_date('PERIODEND')}) AS first_end, max({parse_date('PERIODEND')}) AS last_end
  FROM period_feed WHERE {_KEYS_OK} GROUP BY TICKER, INDEXNAME),
conv AS (SELECT TICKER, INDEXNAME, count(*) AS n FROM spread GROUP BY TICKER, INDEXNAME)
SELECT s.TICKER, s.INDEXNAME, s.labels, p.DURATION AS preferred, s.feed_rows, s.dated_rows, s.first_end,
       s.last_end, coalesce(c.n, 0) AS daily_rows
FROM stats s
LEFT JOIN pref p ON p.TICKER = s.TICKER AND p.INDEXNAME = s.INDEXNAME
LEFT JOIN conv c ON c.TICKER = s.TICKER AND c.INDEXNAME = s.INDEXNAME"""

DAILY_FEED_COVERAGE = f"""
WITH {_LOADED[:-1]},
days AS (
  SELECT TICKER, INDEXNAME, DAY_DATE, CAST(date_trunc('quarter', DAY_DATE) AS DATE) AS quarter_start,
         count(*) AS n, count(*) FILTER (WHERE VALUE IS NULL) AS nulls
  FROM loaded WHERE {_KEYS_OK} AND DAY_DATE IS NOT NULL GROUP BY TICKER, INDEXNAME, DAY_DATE)
SELECT TICKER, INDEXNAME, quarter_start,
       CAST(CAST(quarter_start + INTERVAL 3 MONTH AS DATE) - quarter_start AS INTEGER) AS days_in_quarter,
       sum(n) AS day_rows, count(*) AS distinct_days,
       CAST(quarter_start + INTERVAL 3 MONTH AS DATE) - quarter_start - count(*) AS missing_days,
       count(*) FILTER (WHERE n > 1) AS repeated_days, sum(nulls) AS null_values,
       min(DAY_DATE) AS first_day, max(DAY_DATE) AS last_day,
       max(DAY_DATE >= CAST(quarter_start + INTERVAL 2 MONTH AS DATE)) AS has_snapshot
FROM days GROUP BY TICKER, INDEXNAME, quarter_start"""

def _days_per_label(feed: str, labels: str) -> str:
    return f"""
WITH pc_rows AS (
  SELECT TICKER, INDEXNAME, DURATION, {parse_date('PERIODEND')} AS d,
         {parse_amount('VALUE')} AS v, {parse_amount('CUMULATIVEVALUE')} AS c
  FROM {feed} WHERE {_KEYS_OK} AND DURATION {labels}),
pc_lagged AS (
  SELECT *, lag(d) OVER w AS pd, lag(c) OVER w AS pc FROM pc_rows WHERE d IS NOT NULL
  WINDOW w AS (PARTITION BY TICKER, INDEXNAME, DURATION ORDER BY d, v NULLS FIRST, c NULLS FIRST)),
pc_spans AS (
  SELECT TICKER, INDEXNAME, DURATION, pd AS span_start, CAST(d - 1 AS DATE) AS span_end,
         greatest(d - pd, 1) AS days_in_period, coalesce(pc, 0.0) AS prev_cum, v AS VALUE
  FROM pc_lagged WHERE pd IS NOT NULL)
SELECT TICKER, INDEXNAME, DURATION AS SOURCE_DURATION, DAY_DATE, VALUE / days_in_period AS VALUE,
       prev_cum + ((DAY_DATE - span_start) + 1) * (VALUE / days_in_period) AS CUMULATIVEVALUE
FROM (SELECT *, CAST(unnest(generate_series(CAST(least(span_start, span_end) AS TIMESTAMP),
                                            CAST(greatest(span_start, span_end) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS DAY_DATE
      FROM pc_spans)"""


DAILY_CONVERSION_PER_CADENCE = _days_per_label("period_feed", f"IN {LISTED}")

PERIOD_VALUE_OUTLIERS = f"""WITH {_SPANS},
rates AS (SELECT TICKER, INDEXNAME, PERIODEND_DATE, VALUE / days_in_period AS daily_rate FROM spans
          WHERE VALUE IS NOT NULL),
med AS (SELECT TICKER, INDEXNAME, median(daily_rate) AS median_rate FROM rates GROUP BY TICKER, INDEXNAME),
dev AS (SELECT r.*, m.median_rate, abs(r.daily_rate - m.median_rate) AS dev FROM rates r
        JOIN med m ON r.TICKER = m.TICKER AND r.INDEXNAME = m.INDEXNAME),
mad AS (SELECT TICKER, INDEXNAME, median(dev) AS mad FROM dev GROUP BY TICKER, INDEXNAME)
SELECT d.TICKER, d.INDEXNAME, d.PERIODEND_DATE, d.daily_rate, d.median_rate, m.mad,
       (d.daily_rate - d.median_rate) / m.mad AS score
FROM dev d JOIN mad m ON d.TICKER = m.TICKER AND d.INDEXNAME = m.INDEXNAME
WHERE m.mad > 0 AND d.dev > 5 * m.mad"""

_DAILY_PRIOR_TL = f"WITH {_LOADED}{_metrics('loaded')}{_timeline(curve='prior')}"
_KEYED_OK = "TICKER IS NOT NULL AND INDEXNAME IS NOT NULL"

LATEST_OFFICIAL_TOTALS = """
SELECT ACTUAL_ID, TICKER, INDEXNAME, QUARTER_END, OFFICIAL_TOTAL, REVISION, PUBLISHED_AT FROM (
  SELECT *, row_number() OVER (PARTITION BY TICKER, INDEXNAME, QUARTER_END
                               ORDER BY REVISION DESC, PUBLISHED_AT DESC, ACTUAL_ID DESC) AS rn
  FROM quarter_actuals) WHERE rn = 1"""

_LATEST = f"latest AS ({LATEST_OFFICIAL_TOTALS})"

OFFICIAL_TOTAL_RECONCILIATION = f"""WITH {_SPANS}, {_LATEST},
ft AS (SELECT TICKER, INDEXNAME,
              CAST(date_trunc('quarter', DAY_DATE) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS QUARTER_END,
              sum(VALUE) AS feed_total, count(*) AS covered_days
       FROM spread GROUP BY ALL)
SELECT l.TICKER, l.INDEXNAME, l.QUARTER_END, l.OFFICIAL_TOTAL, f.feed_total, coalesce(f.covered_days, 0) AS covered_days,
       f.feed_total - l.OFFICIAL_TOTAL AS difference,
       CASE WHEN l.OFFICIAL_TOTAL <> 0 THEN (f.feed_total - l.OFFICIAL_TOTAL) / l.OFFICIAL_TOTAL END AS rel_difference
FROM latest l LEFT JOIN ft f ON f.TICKER = l.TICKER AND f.INDEXNAME = l.INDEXNAME AND f.QUARTER_END = l.QUARTER_END"""

FORECAST_VS_OFFICIAL = f"""{_FEED_TL}, {_LATEST}
SELECT r.TICKER, r.INDEXNAME, l.QUARTER_END, r.FORECAST_VALUE, r.ORIGINAL_VALUE, l.OFFICIAL_TOTAL,
       CASE WHEN l.OFFICIAL_TOTAL <> 0 THEN (r.FORECAST_VALUE - l.OFFICIAL_TOTAL) / l.OFFICIAL_TOTAL END AS official_error
FROM report r JOIN latest l ON l.TICKER = r.TICKER AND l.INDEXNAME = r.INDEXNAME
 AND strftime(l.QUARTER_END, '%Y-%m-%d') = r.PERIODEND
WHERE l.OFFICIAL_TOTAL IS NOT NULL"""

BACKTEST_METRICS = f"""{_DAILY_TL}
SELECT TICKER, INDEXNAME, count(*) AS quarters, avg(abs(forecast_error_pct)) AS mape,
       avg(forecast_error_pct) AS bias, sqrt(avg(power(FORECAST_VALUE - ORIGINAL_VALUE, 2))) AS rmse
FROM report WHERE {_KEYED_OK} AND forecast_error_pct IS NOT NULL GROUP BY TICKER, INDEXNAME"""

PRIOR_YEAR_SEASONAL_CURVE = f"""WITH {_LOADED}{_metrics('loaded')}{_PRIOR_CURVE}
SELECT TICKER, INDEXNAME, quarter_start, day_of_quarter, avg_cum_prop AS prior_prop, num_quarters AS prior_quarters
FROM pcurve"""

OUT_OF_SAMPLE_FORECAST_REPORT = f"""{_DAILY_PRIOR_TL}
SELECT {_REPORT_COLS} FROM report"""

OUT_OF_SAMPLE_BACKTEST = f"""{_DAILY_PRIOR_TL},
scored AS (SELECT *, CASE WHEN ORIGINAL_VALUE <> 0 THEN (FORECAST_VALUE - ORIGINAL_VALUE) / ORIGINAL_VALUE END AS err
           FROM report WHERE {_KEYED_OK})
SELECT TICKER, INDEXNAME, count(*) AS quarters, avg(abs(err)) AS mape, avg(err) AS bias,
       sqrt(avg(power(FORECAST_VALUE - ORIGINAL_VALUE, 2))) AS rmse
FROM scored WHERE err IS NOT NULL GROUP BY TICKER, INDEXNAME"""

WEIGHT_SENSITIVITY = f"""{_DAILY_TL},
graded AS (SELECT TICKER, INDEXNAME, simple_forecast, seasonal_forecast, quarter_total,
                  CAST(unnest(generate_series(0, 10)) AS DOUBLE) / 10 AS weight
           FROM report WHERE {_KEYED_OK} AND quarter_total IS NOT NULL AND quarter_total <> 0),
h AS (SELECT *, CASE WHEN seasonal_forecast IS NOT NULL
                     THEN weight * simple_forecast + (1 - weight) * seasonal_forecast
                     ELSE simple_forecast END AS hybrid FROM graded)
SELECT TICKER, INDEXNAME, weight, count(*) AS quarters, avg(abs(hybrid - quarter_total) / abs(quarter_total)) AS mape,
       sqrt(avg(power(hybrid - quarter_total, 2))) AS rmse
FROM h WHERE hybrid IS NOT NULL GROUP BY TICKER, INDEXNAME, weight"""

HYBRID_WEIGHT_FIT = f"""{_DAILY_TL},
fr AS (SELECT TICKER, INDEXNAME, simple_forecast AS s, seasonal_forecast AS z, quarter_total AS t
       FROM report WHERE {_KEYED_OK} AND simple_forecast IS NOT NULL AND seasonal_forecast IS NOT NULL
        AND quarter_total IS NOT NULL),
fit AS (SELECT TICKER, INDEXNAME, count(*) AS quarters,
               CASE WHEN sum((s - z) * (s - z)) > 0
                    THEN least(1.0, greatest(0.0, sum((s - z) * (t - z)) / sum((s - z) * (s - z)))) END AS weight
        FROM fr GROUP BY TICKER, INDEXNAME)
SELECT f.TICKER, f.INDEXNAME, f.quarters, f.weight,
       sqrt(avg(power(coalesce(f.weight, 0) * (r.s - r.z) - (r.t - r.z), 2))) AS rmse_fit
FROM fit f JOIN fr r ON r.TICKER = f.TICKER AND r.INDEXNAME = f.INDEXNAME
GROUP BY f.TICKER, f.INDEXNAME, f.quarters, f.weight"""

FORECAST_ERROR_BANDS = f"""{_DAILY_TL},
kr AS (SELECT * FROM report WHERE {_KEYED_OK}),
pr AS (SELECT a.TICKER, a.INDEXNAME, a.PERIODEND, a.FORECAST_VALUE,
              coalesce(list_sort(list(b.forecast_error_pct) FILTER (WHERE b.forecast_error_pct IS NOT NULL)), [])
                AS errs
       FROM kr a LEFT JOIN kr b ON b.TICKER = a.TICKER AND b.INDEXNAME = a.INDEXNAME AND b.PERIODEND < a.PERIODEND
       GROUP BY a.TICKER, a.INDEXNAME, a.PERIODEND, a.FORECAST_VALUE),
q AS (SELECT *, len(errs) AS n_prior,
             CASE WHEN len(errs) >= 4 THEN errs[CAST(ceil(0.1 * len(errs)) AS INTEGER)] END AS p10,
             CASE WHEN len(errs) >= 4 THEN errs[CAST(ceil(0.9 * len(errs)) AS INTEGER)] END AS p90
      FROM pr)
SELECT TICKER, INDEXNAME, PERIODEND, FORECAST_VALUE, n_prior, p10, p90,
       CASE WHEN 1 + p90 > 0 THEN FORECAST_VALUE / (1 + p90) END AS lower,
       CASE WHEN 1 + p10 > 0 THEN FORECAST_VALUE / (1 + p10) END AS upper
FROM q"""

MONTHLY_SNAPSHOT_FORECASTS = f"""{_DAILY_TL},
ms AS (SELECT *, unnest([1, 2, 3]) AS month_in_quarter FROM timeline WHERE {_KEYED_OK} AND DAY_DATE IS NOT NULL),
ok AS (SELECT * FROM ms WHERE DAY_DATE >= CAST(quarter_start + (month_in_quarter - 1) * INTERVAL 1 MONTH AS DATE)),
first AS (SELECT *, row_number() OVER (PARTITION BY TICKER, INDEXNAME, quarter_start, month_in_quarter
                                       ORDER BY day_of_quarter) AS rn FROM ok)
SELECT TICKER, INDEXNAME, quarter_end, CAST(month_in_quarter AS INTEGER) AS month_in_quarter, AS_OF_DATE,
       day_of_quarter, hybrid_forecast, quarter_total, forecast_error_pct
FROM first WHERE rn = 1"""

_QUARTER_TOTALS_CTE = f"""qt AS (
  SELECT TICKER, INDEXNAME, quarter_start, sum(VALUE) AS quarter_total
  FROM cal2 WHERE {_KEYED_OK} AND DAY_DATE IS NOT NULL GROUP BY TICKER, INDEXNAME, quarter_start)"""

YEAR_OVER_YEAR_CHANGE = f"""{_DAILY_TL}, {_QUARTER_TOTALS_CTE}
SELECT a.TICKER, a.INDEXNAME, a.quarter_start, a.quarter_total, b.quarter_total AS prior_total,
       CASE WHEN b.quarter_total <> 0 THEN (a.quarter_total - b.quarter_total) / b.quarter_total END AS yoy_change
FROM qt a LEFT JOIN qt b ON b.TICKER = a.TICKER AND b.INDEXNAME = a.INDEXNAME
 AND b.quarter_start = CAST(a.quarter_start - INTERVAL 12 MONTH AS DATE)"""

ACCURACY_BY_CADENCE = f"""{_FEED_TL}
SELECT p.DURATION, count(DISTINCT (r.TICKER, r.INDEXNAME)) AS series, count(*) AS report_rows,
       count(r.FORECAST_ERROR_PERCENTAGE) AS scored_rows, avg(abs(r.FORECAST_ERROR_PERCENTAGE)) AS mean_abs_error,
       max(abs(r.FORECAST_ERROR_PERCENTAGE)) AS max_abs_error
FROM report r JOIN pref p ON p.TICKER = r.TICKER AND p.INDEXNAME = r.INDEXNAME
GROUP BY p.DURATION"""


_DISTINCT_RECORDS = "SELECT DISTINCT * FROM feed_deliveries"

DELIVERY_INGEST = f"""
SELECT *, {parse_date('PERIODEND')} AS PERIODEND_DATE,
       TICKER IS NOT NULL AND INDEXNAME IS NOT NULL AND DURATION IS NOT NULL
         AND {parse_date('PERIODEND')} IS NOT NULL AS mergeable
FROM ({_DISTINCT_RECORDS})"""


def _merged(received_filter: str = "TRUE", feed: str = "period_feed", records: str = _DISTINCT_RECORDS) -> str:
    return f"""
WITH recs AS (SELECT *, {parse_date('PERIODEND')} AS d FROM ({records}) WHERE {received_filter}),
keyed AS (SELECT * FROM recs WHERE TICKER IS NOT NULL AND INDEXNAME IS NOT NULL AND DURATION IS NOT NULL
          AND d IS NOT NULL),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TICKER, INDEXNAME, DURATION, d
                                                    ORDER BY RECEIVED_AT DESC, RECORD_ID DESC) AS rn
                       FROM keyed) WHERE rn = 1),
base AS (SELECT *, {parse_date('PERIODEND')} AS d FROM {feed})
SELECT {_RAW} FROM base b
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.TICKER = b.TICKER AND w.INDEXNAME = b.INDEXNAME
                  AND w.DURATION = b.DURATION AND w.d = b.d)
UNION ALL
SELECT {_RAW} FROM win"""


_AS_OF = "RECEIVED_AT <= TIMESTAMPTZ '2026-10-01 00:00:00+00'"

FEED_UPSERT_MERGE = _merged()
POINT_IN_TIME_FEED = _merged(_AS_OF)


def _report_over(feed_sql: str) -> str:
    return f"""WITH src AS ({feed_sql}), {_spans('src')},{_metrics('converted')}{_timeline()}
SELECT {_REPORT_COLS} FROM report"""


VINTAGE_FORECAST_REPORT = _report_over(POINT_IN_TIME_FEED)
STREAM_FORECAST_REPORT = _report_over(FEED_UPSERT_MERGE)

FORECAST_REVISIONS = f"""
WITH earlier AS ({VINTAGE_FORECAST_REPORT}),
final AS ({STREAM_FORECAST_REPORT}),
both_sides AS (
  SELECT coalesce(e.TICKER, f.TICKER) AS TICKER, coalesce(e.INDEXNAME, f.INDEXNAME) AS INDEXNAME,
         coalesce(e.PERIODEND, f.PERIODEND) AS PERIODEND, e.FORECAST_VALUE AS earlier_forecast,
         f.FORECAST_VALUE AS final_forecast, e.PERIODEND IS NOT NULL AS in_e, f.PERIODEND IS NOT NULL AS in_f
  FROM earlier e FULL OUTER JOIN final f
    ON e.TICKER IS NOT DISTINCT FROM f.TICKER AND e.INDEXNAME IS NOT DISTINCT FROM f.INDEXNAME
   AND e.PERIODEND = f.PERIODEND)
SELECT TICKER, INDEXNAME, PERIODEND, earlier_forecast, final_forecast, final_forecast - earlier_forecast AS change,
       CASE WHEN NOT in_e THEN 'new' WHEN NOT in_f THEN 'dropped'
            WHEN (earlier_forecast IS NULL) <> (final_forecast IS NULL)
              OR abs(final_forecast - earlier_forecast) > 1e-9 * greatest(abs(earlier_forecast), abs(final_forecast))
            THEN 'changed' ELSE 'same' END AS status
FROM both_sides"""

RESTATEMENT_AUDIT = f"""
WITH recs AS (SELECT *, {parse_date('PERIODEND')} AS d, {parse_amount('VALUE')} AS v FROM ({_DISTINCT_RECORDS})),
keyed AS (SELECT * FROM recs WHERE TICKER IS NOT NULL AND INDEXNAME IS NOT NULL AND DURATION IS NOT NULL
          AND d IS NOT NULL),
per_key AS (
  SELECT TICKER, INDEXNAME, DURATION, d, count(*) AS versions, min(RECEIVED_AT) AS first_received,
         max(RECEIVED_AT) AS last_received,
         arg_min_null(v, (RECEIVED_AT, RECORD_ID)) AS first_value, arg_max_null(v, (RECEIVED_AT, RECORD_ID)) AS last_value
  FROM keyed GROUP BY TICKER, INDEXNAME, DURATION, d),
base AS (SELECT TICKER, INDEXNAME, DURATION, {parse_date('PERIODEND')} AS d, count(*) AS base_rows
         FROM period_feed GROUP BY ALL)
SELECT k.TICKER, k.INDEXNAME, k.DURATION, k.d AS PERIODEND_DATE, k.versions, coalesce(b.base_rows, 0) AS base_rows,
       k.first_received, k.last_received, k.first_value, k.last_value, k.last_value - k.first_value AS change
FROM per_key k LEFT JOIN base b ON b.TICKER = k.TICKER AND b.INDEXNAME = k.INDEXNAME AND b.DURATION = k.DURATION
 AND b.d = k.d
WHERE k.versions >= 2 OR coalesce(b.base_rows, 0) >= 1"""

LATE_DELIVERY_AUDIT = f"""
WITH recs AS (SELECT CAST(RECEIVED_AT AS DATE) AS receipt_date, {parse_date('PERIODEND')} AS d
              FROM ({_DISTINCT_RECORDS}))
SELECT receipt_date, count(*) AS records, count(*) FILTER (WHERE d IS NULL) AS undated_records,
       count(*) FILTER (WHERE receipt_date - d > 30) AS late_records,
       CAST(max(receipt_date - d) AS INTEGER) AS max_lateness_days
FROM recs GROUP BY receipt_date"""

DELIVERY_BATCH_SUMMARY = f"""
WITH raw AS (SELECT BATCH_ID, count(*) AS n FROM feed_deliveries GROUP BY BATCH_ID),
recs AS (SELECT * FROM ({_DISTINCT_RECORDS})),
per_batch AS (
  SELECT BATCH_ID, max(RECEIVED_AT) AS RECEIVED_AT, count(*) AS records,
         count(DISTINCT (TICKER, INDEXNAME)) FILTER (WHERE TICKER IS NOT NULL AND INDEXNAME IS NOT NULL) AS series,
         min({parse_date('PERIODEND')}) AS first_end, max({parse_date('PERIODEND')}) AS last_end
  FROM recs GROUP BY BATCH_ID)
SELECT p.BATCH_ID, p.RECEIVED_AT, p.records, r.n - p.records AS copies, p.series, p.first_end, p.last_end
FROM per_batch p JOIN raw r ON r.BATCH_ID = p.BATCH_ID"""

INCREMENTAL_DAILY_REFRESH = f"""WITH src AS ({FEED_UPSERT_MERGE}), {_spans('src')}
SELECT * EXCLUDE (DAY_DATE) FROM converted"""

STREAM_DELIVERY_INGEST = DELIVERY_INGEST
STREAM_FEED_UPSERT = FEED_UPSERT_MERGE
STREAM_DAILY_REFRESH = INCREMENTAL_DAILY_REFRESH

STREAM_RECEIPT_COUNTS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, RECEIVED_AT) AS window_start,
       time_bucket(INTERVAL 1 HOUR, RECEIVED_AT) + INTERVAL 1 HOUR AS window_end, count(*) AS records,
       count(DISTINCT (TICKER, INDEXNAME)) FILTER (WHERE TICKER IS NOT NULL AND INDEXNAME IS NOT NULL) AS series
FROM ({_DISTINCT_RECORDS}) GROUP BY 1, 2"""

STREAM_SERIES_LATEST = f"""
WITH recs AS (SELECT *, {parse_date('PERIODEND')} AS d FROM ({_DISTINCT_RECORDS})),
keyed AS (SELECT * FROM recs WHERE TICKER IS NOT NULL AND INDEXNAME IS NOT NULL AND DURATION IS NOT NULL
          AND d IS NOT NULL),
latest AS (SELECT TICKER, INDEXNAME, DURATION, max(d) AS latest_end FROM keyed GROUP BY ALL)
SELECT l.TICKER, l.INDEXNAME, l.DURATION, l.latest_end,
       {parse_amount('arg_max_null(k.VALUE, (k.RECEIVED_AT, k.RECORD_ID))')} AS VALUE,
       {parse_amount('arg_max_null(k.CUMULATIVEVALUE, (k.RECEIVED_AT, k.RECORD_ID))')} AS CUMULATIVEVALUE,
       count(*) AS versions
FROM latest l JOIN keyed k ON k.TICKER = l.TICKER AND k.INDEXNAME = l.INDEXNAME AND k.DURATION = l.DURATION
 AND k.d = l.latest_end
GROUP BY l.TICKER, l.INDEXNAME, l.DURATION, l.latest_end"""

FEED_CSV_SCAN = """
SELECT nullif(TICKER, '') AS TICKER, nullif(DURATION, '') AS DURATION, nullif(PERIODEND, '') AS PERIODEND,
       nullif(INDEXNAME, '') AS INDEXNAME, nullif(VALUE, '') AS VALUE, nullif(CUMULATIVEVALUE, '') AS CUMULATIVEVALUE,
       nullif(COMMENT, '') AS COMMENT, date_trunc('millisecond', RELEASEDDATE) AS RELEASEDDATE, YOYCHANGE,
       nullif(INDEXHEALTH, '') AS INDEXHEALTH
FROM period_feed"""

CSV_SINK = """
SELECT nullif(TICKER, '') AS TICKER, nullif(DURATION, '') AS DURATION, nullif(PERIODEND, '') AS PERIODEND,
       nullif(INDEXNAME, '') AS INDEXNAME, VALUE, CUMULATIVEVALUE, nullif(COMMENT, '') AS COMMENT,
       date_trunc('millisecond', RELEASEDDATE) AS RELEASEDDATE, YOYCHANGE, nullif(INDEXHEALTH, '') AS INDEXHEALTH
FROM daily_feed"""

QUARTER_CALENDAR = f"""{_DAILY_TL}
SELECT TICKER, INDEXNAME, DAY_DATE, quarter_start, quarter_end, days_in_quarter FROM cal2"""

DAY_OF_QUARTER = f"""{_DAILY_TL}
SELECT TICKER, INDEXNAME, DAY_DATE, quarter_start, day_of_quarter FROM metrics2"""

MID_QUARTER_FLAG = f"""{_DAILY_TL}
SELECT TICKER, INDEXNAME, DAY_DATE, quarter_start, DAY_DATE AS AS_OF_DATE,
       DAY_DATE >= CAST(quarter_start + INTERVAL 2 MONTH AS DATE) AS is_mid_quarter
FROM cal2"""

DELIVERY_RUN = f"""
WITH ledger AS ({DELIVERY_INGEST}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mergeable, TICKER, INDEXNAME, DURATION, PERIODEND_DATE
                                        ORDER BY RECEIVED_AT DESC, RECORD_ID DESC) AS rn FROM ledger),
base AS (SELECT TICKER, INDEXNAME, DURATION, {parse_date('PERIODEND')} AS d, count(*) AS n FROM period_feed GROUP BY ALL)
SELECT RECORD_ID, BATCH_ID,
       CASE WHEN NOT mergeable THEN 'set_aside' WHEN rn > 1 THEN 'superseded' WHEN n IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome,
       CASE WHEN mergeable AND rn = 1 THEN coalesce(n, 0) ELSE 0 END AS replaced_rows
FROM ranked r LEFT JOIN base b
  ON b.TICKER = r.TICKER AND b.INDEXNAME = r.INDEXNAME AND b.DURATION = r.DURATION AND b.d = r.PERIODEND_DATE"""

_DAILY_MERGED = _merged("DURATION = 'Day'", "daily_feed", "SELECT DISTINCT * FROM daily_deliveries")
_LOADED_MERGED = f"""merged AS ({_DAILY_MERGED}),
loaded AS (SELECT *, {parse_date('PERIODEND')} AS DAY_DATE FROM merged WHERE DURATION = 'Day'),"""

DAILY_REPORT_REFRESH = f"""WITH {_LOADED_MERGED}{_metrics('loaded')}{_timeline()}
SELECT {_REPORT_COLS} FROM report"""

CURRENT_QUARTER_FORECAST = f"""WITH {_LOADED_MERGED}{_metrics('loaded')}{_PRIOR_CURVE},
newest AS (
  SELECT m.*, c.avg_cum_prop AS prop FROM metrics2 m
  JOIN pcurve c USING (TICKER, INDEXNAME, quarter_start, day_of_quarter)
  QUALIFY row_number() OVER (PARTITION BY TICKER, INDEXNAME ORDER BY quarter_start DESC, day_of_quarter DESC) = 1),
estimated AS (
  SELECT *, quarter_to_date_value / day_of_quarter * days_in_quarter AS run_rate,
         CASE WHEN prop > 0 THEN quarter_to_date_value / prop END AS seasonal FROM newest),
blended AS (SELECT *, coalesce(0.7 * run_rate + 0.3 * seasonal, run_rate) AS forecast FROM estimated)
SELECT TICKER, INDEXNAME, DAY_DATE AS AS_OF_DATE, quarter_end, date_diff('day', DAY_DATE, quarter_end) AS days_left,
       quarter_to_date_value, run_rate, seasonal, forecast,
       CUMULATIVEVALUE - quarter_to_date_value + forecast AS forecast_level
FROM blended"""

DAILY_FEED_REPAIR = f"""WITH {_LOADED}
kept AS (
  SELECT TICKER, INDEXNAME, DAY_DATE, VALUE AS v, CUMULATIVEVALUE AS c FROM loaded
  WHERE {_KEYS_OK} AND DAY_DATE IS NOT NULL AND VALUE IS NOT NULL AND CUMULATIVEVALUE IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TICKER, INDEXNAME, DAY_DATE
                             ORDER BY RELEASEDDATE DESC NULLS LAST, VALUE DESC, CUMULATIVEVALUE DESC) = 1),
calendar AS (
  SELECT TICKER, INDEXNAME, CAST(unnest(generate_series(min(DAY_DATE), max(DAY_DATE), INTERVAL 1 DAY)) AS DATE) AS DAY_DATE
  FROM kept GROUP BY TICKER, INDEXNAME),
around AS (
  SELECT k.DAY_DATE AS day, d.TICKER, d.INDEXNAME, d.DAY_DATE, a.DAY_DATE AS a_day, a.c AS a_c, b.DAY_DATE AS b_day, b.v AS b_v, b.c AS b_c
  FROM calendar d
  LEFT JOIN kept k ON k.TICKER = d.TICKER AND k.INDEXNAME = d.INDEXNAME AND k.DAY_DATE = d.DAY_DATE
  ASOF JOIN kept a ON a.TICKER = d.TICKER AND a.INDEXNAME = d.INDEXNAME AND a.DAY_DATE <= d.DAY_DATE
  ASOF JOIN kept b ON b.TICKER = d.TICKER AND b.INDEXNAME = d.INDEXNAME AND b.DAY_DATE >= d.DAY_DATE),
shared AS (SELECT *, (b_c - b_v - a_c) / (date_diff('day', a_day, b_day) - 1) AS share FROM around)
SELECT TICKER, INDEXNAME, DAY_DATE, CASE WHEN day IS NULL THEN share ELSE b_v END AS VALUE,
       CASE WHEN day IS NULL THEN a_c + date_diff('day', a_day, DAY_DATE) * share ELSE b_c END AS CUMULATIVEVALUE,
       day IS NULL AS filled
FROM shared"""

SEASONAL_STABILITY = f"""{_DAILY_TL}
SELECT a.TICKER, a.INDEXNAME, a.quarter_start, count(*) AS shared_days,
       avg(abs(a.quarter_proportion - b.quarter_proportion)) AS mean_gap,
       max(abs(a.quarter_proportion - b.quarter_proportion)) AS max_gap
FROM metrics2 a JOIN metrics2 b
  ON b.TICKER = a.TICKER AND b.INDEXNAME = a.INDEXNAME AND b.day_of_quarter = a.day_of_quarter
 AND b.quarter_start = CAST(a.quarter_start - INTERVAL 12 MONTH AS DATE)
WHERE a.quarter_proportion IS NOT NULL AND b.quarter_proportion IS NOT NULL
GROUP BY a.TICKER, a.INDEXNAME, a.quarter_start"""

_ALL_RECORDS = """SELECT DISTINCT * REPLACE (RECORD_ID * 2 AS RECORD_ID) FROM feed_deliveries
UNION ALL SELECT DISTINCT * REPLACE (RECORD_ID * 2 + 1 AS RECORD_ID) FROM cadence_backfills"""


def _labelled_days(feed: str) -> str:
    """Preferred label and converted value per day of each series; a null day for the label alone."""
    return f"""
SELECT TICKER, INDEXNAME, DURATION, NULL::DATE AS DAY_DATE, NULL::DOUBLE AS total FROM (
  WITH {_preferred(feed)} SELECT * FROM pref)
UNION ALL
SELECT TICKER, INDEXNAME, NULL, DAY_DATE, total FROM (
  WITH {_spans(feed)} SELECT TICKER, INDEXNAME, DAY_DATE, sum(VALUE) AS total FROM converted GROUP BY ALL)"""


CADENCE_CHANGE_AUDIT = f"""
WITH after_feed AS ({_merged(records=_ALL_RECORDS)}),
old AS ({_labelled_days('period_feed')}), new AS ({_labelled_days('after_feed')}),
changed AS (
  SELECT o.TICKER, o.INDEXNAME, o.DURATION AS old_duration, n.DURATION AS new_duration
  FROM old o JOIN new n ON n.TICKER = o.TICKER AND n.INDEXNAME = o.INDEXNAME
  WHERE o.DAY_DATE IS NULL AND n.DAY_DATE IS NULL AND o.DURATION IS DISTINCT FROM n.DURATION),
moved AS (
  SELECT TICKER, INDEXNAME, DAY_DATE, o.total AS old_value, n.total AS new_value
  FROM (SELECT * FROM old WHERE DAY_DATE IS NOT NULL) o
  FULL JOIN (SELECT * FROM new WHERE DAY_DATE IS NOT NULL) n USING (TICKER, INDEXNAME, DAY_DATE)
  WHERE (o.total IS NULL) <> (n.total IS NULL) OR abs(n.total - o.total) > 1e-9 * greatest(abs(o.total), abs(n.total)))
SELECT c.TICKER, c.INDEXNAME, old_duration, new_duration, DAY_DATE, old_value, new_value
FROM changed c LEFT JOIN moved m ON m.TICKER = c.TICKER AND m.INDEXNAME = c.INDEXNAME"""


FULL_HISTORY_CONVERSION = f"""
WITH after_feed AS ({_merged(records=_ALL_RECORDS)}),
days AS ({_days_per_label('after_feed', 'IS NOT NULL')})
SELECT * EXCLUDE (place) FROM (
  SELECT *, rank() OVER (PARTITION BY TICKER, INDEXNAME, DAY_DATE ORDER BY {rank_of('SOURCE_DURATION')}, SOURCE_DURATION) AS place
  FROM days WHERE VALUE IS NOT NULL) WHERE place = 1"""

OFFICIAL_TOTAL_ALIGNMENT = f"""WITH {_SPANS}, {_LATEST},
days AS (SELECT *, CAST(date_trunc('quarter', DAY_DATE) AS DATE) AS q FROM converted),
totals AS (
  SELECT TICKER, INDEXNAME, q, count(VALUE) AS n, sum(VALUE) AS s, count(DISTINCT DAY_DATE) FILTER (WHERE VALUE IS NOT NULL) AS covered
  FROM days GROUP BY ALL),
shares AS (
  SELECT t.TICKER, t.INDEXNAME, t.q, (l.OFFICIAL_TOTAL - s) / n AS share
  FROM totals t JOIN latest l ON l.TICKER = t.TICKER AND l.INDEXNAME = t.INDEXNAME
    AND l.QUARTER_END = CAST(t.q + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
  WHERE l.OFFICIAL_TOTAL IS NOT NULL AND covered = CAST(t.q + INTERVAL 3 MONTH AS DATE) - t.q),
corrected AS (
  SELECT d.*, share, CASE WHEN VALUE IS NULL THEN 0 ELSE coalesce(share, 0) END AS correction FROM days d LEFT JOIN shares USING (TICKER, INDEXNAME, q))
SELECT TICKER, INDEXNAME, DAY_DATE, VALUE + correction AS VALUE,
       CUMULATIVEVALUE + sum(correction) OVER (PARTITION BY TICKER, INDEXNAME ORDER BY DAY_DATE RANGE UNBOUNDED PRECEDING) AS CUMULATIVEVALUE,
       share IS NOT NULL AS aligned
FROM corrected"""

_VERSIONS = """versions AS (
  SELECT 0 AS version, NULL AS last_received
  UNION ALL SELECT row_number() OVER (ORDER BY last), last FROM (
    SELECT max(RECEIVED_AT) AS last FROM feed_deliveries GROUP BY date_trunc('month', RECEIVED_AT)))"""

FEED_STORE_UPKEEP = f"""
WITH {_VERSIONS},
kept AS (SELECT * FROM versions ORDER BY version DESC LIMIT 3),
keyed AS (SELECT *, PERIODEND_DATE AS d FROM ({DELIVERY_INGEST}) WHERE mergeable),
win AS (SELECT * FROM (
  SELECT version, k.*, row_number() OVER (PARTITION BY version, TICKER, INDEXNAME, DURATION, d ORDER BY RECEIVED_AT DESC, RECORD_ID DESC) AS rn
  FROM kept JOIN keyed k ON RECEIVED_AT <= last_received) WHERE rn = 1),
held AS (
  SELECT version, VALUE FROM kept CROSS JOIN (SELECT *, {parse_date('PERIODEND')} AS d FROM period_feed) b
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.version = kept.version AND w.TICKER = b.TICKER AND w.INDEXNAME = b.INDEXNAME
                    AND w.DURATION = b.DURATION AND w.d = b.d)
  UNION ALL SELECT version, VALUE FROM win)
SELECT CAST(version AS INTEGER) AS version, any_value(last_received) AS last_received, count(*) AS feed_rows,
       sum({parse_amount('VALUE')}) AS value_total
FROM held JOIN kept USING (version) GROUP BY version"""

DELIVERY_WITHDRAWAL = f"""
WITH keyed AS (
  SELECT *, RECEIVED_AT >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND RECEIVED_AT < TIMESTAMPTZ '2026-10-01 00:00:00+00' AS withdrawn
  FROM ({DELIVERY_INGEST}) WHERE mergeable),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY TICKER, INDEXNAME, DURATION, PERIODEND_DATE ORDER BY RECEIVED_AT DESC, RECORD_ID DESC) AS before,
         row_number() OVER (PARTITION BY TICKER, INDEXNAME, DURATION, PERIODEND_DATE, withdrawn ORDER BY RECEIVED_AT DESC, RECORD_ID DESC) AS after
  FROM keyed),
base AS (
  SELECT TICKER, INDEXNAME, DURATION, {parse_date('PERIODEND')} AS PERIODEND_DATE, count(*) AS n FROM period_feed GROUP BY ALL)
SELECT l.TICKER, l.INDEXNAME, l.DURATION, l.PERIODEND_DATE, l.RECORD_ID AS withdrawn_id,
       CASE WHEN o.RECORD_ID IS NOT NULL THEN 'other_version' WHEN n IS NOT NULL THEN 'base_rows' ELSE 'removed' END AS outcome,
       o.RECORD_ID AS restored_id, CASE WHEN o.RECORD_ID IS NOT NULL THEN 1 ELSE coalesce(n, 0) END AS restored_rows
FROM (SELECT * FROM placed WHERE before = 1 AND withdrawn) l
LEFT JOIN (SELECT * FROM placed WHERE after = 1 AND NOT withdrawn) o USING (TICKER, INDEXNAME, DURATION, PERIODEND_DATE)
LEFT JOIN base USING (TICKER, INDEXNAME, DURATION, PERIODEND_DATE)"""

_PLAIN_TEXT = "lower(trim({}))"
_PLAIN_PAIR = f"{_PLAIN_TEXT.format('TICKER')} AS t, {_PLAIN_TEXT.format('INDEXNAME')} AS i"
_MONTH_FIRST = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"
_THOUSANDS = r"^\s*[+-]?\d{1,3}(,\d{3})+(\.\d*)?([eE][+-]?\d+)?\s*$"


def _any_amount(name: str) -> str:
    return parse_amount(f"(CASE WHEN regexp_matches({name}, '{_THOUSANDS}') THEN replace({name}, ',', '') ELSE {name} END)")


# levels are repaired row by row, each from the row before it
PERIOD_FEED_REPAIR = f"""
WITH RECURSIVE spellings AS (
  SELECT t, i, TICKER, INDEXNAME FROM (
    SELECT *, row_number() OVER (PARTITION BY t, i ORDER BY n DESC, TICKER, INDEXNAME) AS rn FROM (
      SELECT {_PLAIN_PAIR}, TICKER, INDEXNAME, count(*) AS n FROM period_feed WHERE {_KEYS_OK} GROUP BY ALL)) WHERE rn = 1),
labels AS (SELECT unnest({LISTED.replace('(', '[').replace(')', ']')}) AS label),
typed AS (
  SELECT s.TICKER, s.INDEXNAME, coalesce(label, DURATION) AS DURATION,
         {parse_date(f"regexp_replace(PERIODEND, '{_MONTH_FIRST}', '" + chr(92) + "3-" + chr(92) + "1-" + chr(92) + "2')")} AS d,
         {_any_amount('VALUE')} AS v, {_any_amount('CUMULATIVEVALUE')} AS c, RELEASEDDATE
  FROM (SELECT *, {_PLAIN_PAIR} FROM period_feed WHERE {_KEYS_OK}) f JOIN spellings s ON s.t = f.t AND s.i = f.i
  LEFT JOIN labels ON lower(label) = {_PLAIN_TEXT.format('DURATION')}),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY TICKER, INDEXNAME, DURATION ORDER BY d) AS place FROM (
    SELECT *, row_number() OVER (PARTITION BY TICKER, INDEXNAME, DURATION, d
                                 ORDER BY RELEASEDDATE DESC NULLS LAST, v DESC NULLS LAST, c DESC NULLS LAST) AS rn
    FROM typed WHERE d IS NOT NULL AND DURATION IS NOT NULL) WHERE rn = 1),
repaired AS (
  SELECT TICKER, INDEXNAME, DURATION, d, v, c, place FROM kept WHERE place = 1
  UNION ALL
  SELECT k.TICKER, k.INDEXNAME, k.DURATION, k.d, coalesce(k.v, k.c - p.c), coalesce(k.c, p.c + k.v), k.place
  FROM repaired p JOIN kept k ON k.TICKER = p.TICKER AND k.INDEXNAME = p.INDEXNAME AND k.DURATION = p.DURATION AND k.place = p.place + 1)
SELECT TICKER, INDEXNAME, DURATION, d AS PERIODEND_DATE, v AS VALUE, c AS CUMULATIVEVALUE FROM repaired"""

JOB_DRY_RUN = f"""
WITH {_SPANS},
by_day AS ({QUARTERLY_FORECAST_REPORT}),
daily_rows AS (
  SELECT 'daily' AS job, f.TICKER, f.INDEXNAME, CASE
    WHEN f.TICKER IS NULL OR f.INDEXNAME IS NULL THEN 'null_key'
    WHEN f.DURATION IS NULL OR f.DURATION IS DISTINCT FROM p.DURATION THEN 'other_cadence'
    WHEN {parse_date('PERIODEND')} IS NULL THEN 'no_date'
    WHEN row_number() OVER (PARTITION BY f.TICKER, f.INDEXNAME, f.DURATION ORDER BY {parse_date('PERIODEND')} NULLS LAST) = 1 THEN 'anchor'
    ELSE 'converted' END AS outcome
  FROM period_feed f LEFT JOIN pref p ON p.TICKER = f.TICKER AND p.INDEXNAME = f.INDEXNAME),
quarterly_rows AS (
  SELECT 'quarterly' AS job, TICKER, INDEXNAME, CASE
    WHEN DURATION IS DISTINCT FROM 'Day' THEN 'not_day'
    WHEN {parse_date('PERIODEND')} IS NULL THEN 'no_date'
    WHEN EXISTS (SELECT 1 FROM by_day r WHERE r.TICKER IS NOT DISTINCT FROM f.TICKER AND r.INDEXNAME IS NOT DISTINCT FROM f.INDEXNAME
                 AND date_trunc('quarter', CAST(r.PERIODEND AS DATE)) = date_trunc('quarter', {parse_date('f.PERIODEND')})) THEN 'reported'
    ELSE 'no_snapshot' END AS outcome
  FROM daily_feed f),
names AS (
  SELECT 'daily' AS job, unnest(['null_key', 'other_cadence', 'no_date', 'anchor', 'converted']) AS outcome
  UNION ALL SELECT 'quarterly', unnest(['not_day', 'no_date', 'no_snapshot', 'reported']))
SELECT job, outcome, count(r.job) AS input_rows, count(DISTINCT (r.TICKER, r.INDEXNAME)) FILTER (WHERE r.job IS NOT NULL) AS series,
       CASE outcome WHEN 'converted' THEN (SELECT count(*) FROM converted) WHEN 'reported' THEN (SELECT count(*) FROM by_day) ELSE 0 END AS output_rows
FROM names n LEFT JOIN (SELECT * FROM daily_rows UNION ALL SELECT * FROM quarterly_rows) r USING (job, outcome) GROUP BY job, outcome"""
