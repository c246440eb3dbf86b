"""DuckDB SQL stating what the core jobs return, over the input tables as views
(``issue_records``, ``holiday_feed``).  The tests run it as an independent check:
business time here is summed day by day, while the Spark plans use the
closed-form running clock.
"""

# Accepted timestamp text: date, optional 'T'/space + HH:mm[:ss[.fraction]], optional Z or +-HH:mm.
_TS = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}:\d{2})?$"


def _parse(x: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_TS}', {i})"

    local = (f"try_strptime({g(1)} || ' ' || coalesce(nullif({g(2)}, ''), '00') || ':' || "
             f"coalesce(nullif({g(3)}, ''), '00') || ':' || coalesce(nullif({g(4)}, ''), '00') || '.' || "
             f"rpad(left({g(5)}, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')")
    off = g(6)
    minutes = (f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE (CASE WHEN left({off}, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({off}, 2, 2) AS INTEGER) * 60 + CAST(substr({off}, 5, 2) AS INTEGER)) END)")
    return f"(CASE WHEN regexp_full_match({x}, '{_TS}') THEN {local} - to_minutes({minutes}) END)"


HOLIDAY_DATES_CTES = """
br_dates AS (
  SELECT try_strptime(date, '%Y-%m-%d')::DATE AS d FROM holiday_feed WHERE countryCode = 'BR'
),
hol AS (
  SELECT DISTINCT d FROM br_dates WHERE (SELECT count(*) FROM br_dates WHERE d IS NULL) = 0
)"""

HOLIDAY_DATES = "WITH" + HOLIDAY_DATES_CTES + """
SELECT d AS holiday_date, isodow(d) <= 5 AS is_weekday FROM hol"""

def _current_issues_ctes(source: str = "issue_records") -> str:
    return f"""
dedup AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY source_file, record_no ORDER BY source_file) = 1
),
cur AS (
  SELECT * FROM dedup WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, source_file DESC, record_no DESC) = 1
  UNION ALL
  SELECT * FROM dedup WHERE id IS NULL
)"""


CURRENT_ISSUES_CTES = _current_issues_ctes()

MERGE_ISSUE_VERSIONS = "WITH" + CURRENT_ISSUES_CTES + "\nSELECT * FROM cur"

DEDUPE_ISSUE_RECORDS = "WITH" + CURRENT_ISSUES_CTES + "\nSELECT * FROM dedup"

def _silver_ctes(source: str = "issue_records") -> str:
    return HOLIDAY_DATES_CTES + "," + _current_issues_ctes(source) + f""",
flat AS (
  SELECT c.id, c.issue_type, c.status, c.priority,
         a.e.id AS assignee_id, a.e.name AS assignee_name, a.e.email AS assignee_email,
         {_parse('t.p.created_at')} AS created_at,
         {_parse('t.p.resolved_at')} AS resolved_at
  FROM cur c,
       UNNEST(c.timestamps) AS t(p),
       UNNEST(CASE WHEN c.assignee IS NULL OR len(c.assignee) = 0 THEN [NULL] ELSE c.assignee END) AS a(e)
),
base AS (
  SELECT row_number() OVER () AS rid, * FROM flat WHERE resolved_at IS NOT NULL
),
days AS (
  SELECT b.rid, g.d::DATE AS day,
         greatest(b.created_at, g.d + INTERVAL 8 HOUR) AS lo,
         least(b.resolved_at, g.d + INTERVAL 18 HOUR) AS hi
  FROM base b, generate_series(date_trunc('day', b.created_at), date_trunc('day', b.resolved_at), INTERVAL 1 DAY) AS g(d)
  WHERE b.created_at IS NOT NULL AND b.resolved_at > b.created_at
),
busy AS (
  SELECT rid, sum(CASE WHEN isodow(day) <= 5 AND day NOT IN (SELECT d FROM hol) AND hi > lo
                       THEN epoch_us(hi) - epoch_us(lo) ELSE 0 END) AS us,
         sum(CASE WHEN isodow(day) <= 5 AND hi > lo THEN epoch_us(hi) - epoch_us(lo) ELSE 0 END) AS us0
  FROM days GROUP BY rid
),
scored AS (
  SELECT b.*, CAST(round_even(coalesce(u.us, 0) / 36000000.0, 0) AS BIGINT) AS hh,
         CAST(round_even(coalesce(u.us0, 0) / 36000000.0, 0) AS BIGINT) AS hh0,
         CASE b.priority WHEN 'High' THEN 24 WHEN 'Medium' THEN 72 WHEN 'Low' THEN 120 END AS target
  FROM base b LEFT JOIN busy u USING (rid)
),
silver AS (
  SELECT id, issue_type, status, priority, assignee_id, assignee_name, assignee_email, created_at, resolved_at,
         hh / 100.0 AS resolution_hours, round_even(hh / 8.0, 0) / 100.0 AS resolution_days,
         CAST(target AS INTEGER) AS sla_expected_hours, coalesce(hh <= target * 100, false) AS sla_met, hh, hh0
  FROM scored
),
gold AS (
  SELECT * FROM silver WHERE status <> 'Open'
)"""


SILVER_CTES = _silver_ctes()

_SILVER_COLS = ("id, issue_type, status, priority, assignee_id, assignee_name, assignee_email, created_at, "
                "resolved_at, resolution_hours, resolution_days, sla_expected_hours, sla_met")

BUILD_SILVER_ISSUES = "WITH" + SILVER_CTES + f"\nSELECT {_SILVER_COLS} FROM silver"
BUILD_GOLD_ISSUES = "WITH" + SILVER_CTES + f"\nSELECT {_SILVER_COLS} FROM gold"

SILVER_COMPLIANCE_BY_PRIORITY = "WITH" + SILVER_CTES + """
SELECT priority, count(id) AS total_issues, count(*) FILTER (WHERE sla_met) AS met_sla,
       round_even(count(*) FILTER (WHERE sla_met) * 10000.0 / count(*), 0) / 100 AS sla_compliance_pct
FROM silver WHERE priority IS NOT NULL GROUP BY priority"""

GOLD_COMPLIANCE_BY_PRIORITY = "WITH" + SILVER_CTES + """
SELECT priority, count(id) AS total_issues, count(*) FILTER (WHERE sla_met) AS met_sla,
       count(*) FILTER (WHERE NOT sla_met) AS failed_sla,
       round_even(count(*) FILTER (WHERE sla_met) * 10000.0 / count(*), 0) / 100 AS compliance_pct
FROM gold WHERE priority IS NOT NULL GROUP BY priority"""

ASSIGNEE_PERFORMANCE = "WITH" + SILVER_CTES + """
SELECT assignee_id, count(id) AS issues_count, CAST(sum(hh) AS BIGINT) / 100.0 AS total_resolution_hours,
       round_even(sum(hh) / count(*), 0) / 100.0 AS avg_resolution_hours,
       round_even(median(hh), 0) / 100.0 AS median_resolution_hours,
       count(*) FILTER (WHERE sla_met) AS sla_met_count,
       round_even(count(*) FILTER (WHERE sla_met) * 10000.0 / count(*), 0) / 100 AS sla_compliance_pct
FROM gold GROUP BY assignee_id"""

REPORT_AVG_SLA_BY_ANALYST = "WITH" + SILVER_CTES + """
SELECT coalesce(assignee_id, 'Unassigned') AS assignee_id, coalesce(assignee_name, 'Unassigned') AS assignee_name,
       count(id) AS issues_quantity, round_even(sum(hh) / count(*), 0) / 100.0 AS avg_sla_hours
FROM gold GROUP BY 1, 2"""

REPORT_AVG_SLA_BY_ISSUE_TYPE = "WITH" + SILVER_CTES + """
SELECT issue_type, count(id) AS issues_quantity, round_even(sum(hh) / count(*), 0) / 100.0 AS avg_sla_hours
FROM gold GROUP BY issue_type"""

MONTHLY_COMPLIANCE_BY_PRIORITY = "WITH" + SILVER_CTES + """
SELECT strftime(resolved_at, '%Y-%m') AS resolved_month, priority, count(*) AS rows,
       count(*) FILTER (WHERE sla_met) AS met,
       round_even(count(*) FILTER (WHERE sla_met) * 10000.0 / count(*), 0) / 100 AS compliance_pct,
       round_even(sum(hh) / count(*), 0) / 100.0 AS avg_hours
FROM gold GROUP BY 1, 2"""

ANALYST_MONTHLY_WORKLOAD = "WITH" + SILVER_CTES + """
SELECT assignee_id, strftime(resolved_at, '%Y-%m') AS resolved_month, count(*) AS rows,
       CAST(sum(hh) AS BIGINT) / 100.0 AS total_hours, count(*) FILTER (WHERE sla_met) AS met,
       round_even(count(*) FILTER (WHERE sla_met) * 10000.0 / count(*), 0) / 100 AS compliance_pct
FROM gold WHERE assignee_id IS NOT NULL GROUP BY 1, 2"""

UNMAPPED_PRIORITY_VALUES = "WITH" + SILVER_CTES + """
SELECT priority, count(*) AS silver_rows, count(DISTINCT id) AS distinct_ids
FROM silver WHERE priority IS NULL OR priority NOT IN ('High', 'Medium', 'Low') GROUP BY priority"""

BUSINESS_HOURS = "WITH" + HOLIDAY_DATES_CTES + "," + CURRENT_ISSUES_CTES + f""",
pairs AS (
  SELECT d.source_file, d.record_no, CAST(t.i - 1 AS INTEGER) AS pair_no,
         {_parse('d.timestamps[t.i].created_at')} AS start_at,
         {_parse('d.timestamps[t.i].resolved_at')} AS end_at
  FROM dedup d, generate_series(1, len(d.timestamps)) AS t(i)
),
days AS (
  SELECT p.source_file, p.record_no, p.pair_no, g.d::DATE AS day,
         greatest(p.start_at, g.d + INTERVAL 8 HOUR) AS lo, least(p.end_at, g.d + INTERVAL 18 HOUR) AS hi
  FROM pairs p, generate_series(date_trunc('day', p.start_at), date_trunc('day', p.end_at), INTERVAL 1 DAY) AS g(d)
  WHERE p.start_at IS NOT NULL AND p.end_at > p.start_at
),
busy AS (
  SELECT source_file, record_no, pair_no,
         sum(CASE WHEN isodow(day) <= 5 AND day NOT IN (SELECT d FROM hol) AND hi > lo
                  THEN epoch_us(hi) - epoch_us(lo) ELSE 0 END) AS us
  FROM days GROUP BY 1, 2, 3
)
SELECT p.source_file, p.record_no, p.pair_no, p.start_at, p.end_at,
       round_even(coalesce(b.us, 0) / 36000000.0, 0) / 100.0 AS business_hours
FROM pairs p LEFT JOIN busy b USING (source_file, record_no, pair_no)"""


def _pct(part: str, whole: str) -> str:
    return f"round_even(({part}) * 10000.0 / nullif({whole}, 0), 0) / 100"


_MET = "count(*) FILTER (WHERE sla_met)"

COMPLIANCE_ROLLUP_TYPE_PRIORITY = "WITH" + SILVER_CTES + f"""
SELECT 'detail' AS level, issue_type, priority, count(*) AS rows, {_MET} AS met, {_pct(_MET, 'count(*)')} AS compliance_pct
FROM gold GROUP BY issue_type, priority
UNION ALL
SELECT 'issue_type', issue_type, NULL, count(*), {_MET}, {_pct(_MET, 'count(*)')} FROM gold GROUP BY issue_type
UNION ALL
SELECT 'total', NULL, NULL, count(*), {_MET}, {_pct(_MET, 'count(*)')} FROM gold"""


def _prio_pct(p: str) -> str:
    return _pct(f"count(*) FILTER (WHERE priority = '{p}' AND sla_met)", f"count(*) FILTER (WHERE priority = '{p}')")


COMPLIANCE_PIVOT_BY_TYPE = "WITH" + SILVER_CTES + f"""
SELECT issue_type, {_prio_pct('High')} AS high_pct, {_prio_pct('Medium')} AS medium_pct, {_prio_pct('Low')} AS low_pct,
       count(*) FILTER (WHERE priority IS NULL OR priority NOT IN ('High', 'Medium', 'Low')) AS other_rows
FROM gold GROUP BY issue_type"""

TOP_SLOWEST_PER_PRIORITY = "WITH" + SILVER_CTES + """
SELECT priority, CAST(rk AS INTEGER) AS rank, id, assignee_id, resolved_at, resolution_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY priority ORDER BY resolution_hours DESC, id ASC NULLS LAST,
                                assignee_id ASC NULLS LAST, resolved_at ASC) AS rk
  FROM gold WHERE priority IN ('High', 'Medium', 'Low')) t
WHERE rk <= 10"""

ANALYST_RANK_BY_TYPE = "WITH" + SILVER_CTES + """,
g AS (SELECT issue_type, assignee_id, count(*) AS rows, sum(hh) AS s FROM gold
      WHERE assignee_id IS NOT NULL GROUP BY issue_type, assignee_id)
SELECT issue_type, assignee_id, rows, round_even(s / rows, 0) / 100.0 AS avg_hours,
       CAST(rank() OVER (PARTITION BY issue_type ORDER BY s / rows) AS INTEGER) AS rank_in_type
FROM g"""

ROLLING_COMPLIANCE_7D = "WITH" + SILVER_CTES + f""",
daily AS (SELECT resolved_at::DATE AS d, count(*) AS n, {_MET} AS m FROM gold GROUP BY 1),
dates AS (SELECT g.d::DATE AS d FROM (SELECT min(d) AS lo, max(d) AS hi FROM daily) s,
          generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d)),
filled AS (SELECT dates.d, coalesce(n, 0) AS n, coalesce(m, 0) AS m FROM dates LEFT JOIN daily USING (d)),
win AS (SELECT d, n, sum(n) OVER w AS n7, sum(m) OVER w AS m7 FROM filled
        WINDOW w AS (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT d AS resolved_date, CAST(n AS BIGINT) AS rows_day, CAST(n7 AS BIGINT) AS rows_7d, CAST(m7 AS BIGINT) AS met_7d,
       {_pct('m7', 'n7')} AS compliance_pct_7d
FROM win"""

RESOLUTION_HOURS_HISTOGRAM = "WITH" + SILVER_CTES + """,
b AS (SELECT priority,
        CASE WHEN resolution_hours < 4 THEN 0.0 WHEN resolution_hours < 8 THEN 4.0 WHEN resolution_hours < 24 THEN 8.0
             WHEN resolution_hours < 72 THEN 24.0 WHEN resolution_hours < 120 THEN 72.0 ELSE 120.0 END AS bucket_from
      FROM gold)
SELECT priority, bucket_from,
       CASE bucket_from WHEN 0.0 THEN 4.0 WHEN 4.0 THEN 8.0 WHEN 8.0 THEN 24.0 WHEN 24.0 THEN 72.0
                        WHEN 72.0 THEN 120.0 END AS bucket_to, count(*) AS rows
FROM b GROUP BY priority, bucket_from"""

SLA_TARGET_WHAT_IF = "WITH" + SILVER_CTES + f""",
t AS (SELECT *, CASE priority WHEN 'High' THEN 16 WHEN 'Medium' THEN 48 WHEN 'Low' THEN 96 END AS alt
      FROM gold WHERE priority IN ('High', 'Medium', 'Low'))
SELECT priority, CAST(alt AS INTEGER) AS alternative_target, count(*) AS rows, {_MET} AS met_current,
       count(*) FILTER (WHERE hh <= alt * 100) AS met_alternative, {_pct(_MET, 'count(*)')} AS pct_current,
       {_pct('count(*) FILTER (WHERE hh <= alt * 100)', 'count(*)')} AS pct_alternative
FROM t GROUP BY priority, alt"""

EXACT_RESOLUTION_PERCENTILES = "WITH" + SILVER_CTES + """
SELECT priority, count(*) AS rows, quantile_cont(hh, 0.5) / 100.0 AS p50, quantile_cont(hh, 0.9) / 100.0 AS p90,
       quantile_cont(hh, 0.99) / 100.0 AS p99
FROM gold GROUP BY priority"""

ANALYST_TOP5_BY_MONTH = "WITH" + SILVER_CTES + """,
g AS (SELECT strftime(resolved_at, '%Y-%m') AS resolved_month, assignee_id, count(*) AS rows
      FROM gold WHERE assignee_id IS NOT NULL GROUP BY 1, 2)
SELECT resolved_month, CAST(rk AS INTEGER) AS rank, assignee_id, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY resolved_month ORDER BY rows DESC, assignee_id) AS rk FROM g) t
WHERE rk <= 5"""

ISSUE_FANOUT_COUNTS = "WITH" + SILVER_CTES + """
SELECT id, count(*) AS silver_rows, count(DISTINCT assignee_id) AS distinct_assignees,
       count(DISTINCT {'c': created_at, 'r': resolved_at}) AS periods, CAST(sum(hh) AS BIGINT) / 100.0 AS total_resolution_hours
FROM silver WHERE id IS NOT NULL GROUP BY id"""

PREVIEW_ROWS = "WITH" + SILVER_CTES + """
SELECT id, priority, assignee_id, resolution_hours, sla_expected_hours, sla_met FROM silver
ORDER BY id ASC NULLS LAST, assignee_id ASC NULLS LAST, resolved_at, issue_type, status, priority, assignee_name,
         assignee_email, created_at, resolution_hours, resolution_days, sla_expected_hours, sla_met
LIMIT 30"""

HOLIDAY_EFFECT_BY_MONTH = "WITH" + SILVER_CTES + """
SELECT strftime(resolved_at, '%Y-%m') AS resolved_month, count(*) AS rows,
       CAST(sum(hh) AS BIGINT) / 100.0 AS hours_with_holidays, CAST(sum(hh0) AS BIGINT) / 100.0 AS hours_without_holidays,
       CAST(sum(hh0) - sum(hh) AS BIGINT) / 100.0 AS holiday_hours
FROM gold GROUP BY 1"""

COMPLIANCE_BY_PROJECT = "WITH" + SILVER_CTES + f""",
proj AS (SELECT id, fields.project AS project FROM cur WHERE id IS NOT NULL),
g AS (SELECT gold.*, proj.project FROM gold LEFT JOIN proj ON gold.id = proj.id)
SELECT project, count(*) AS rows, {_MET} AS met, {_pct(_MET, 'count(*)')} AS compliance_pct,
       round_even(sum(hh) / count(*), 0) / 100.0 AS avg_hours
FROM g GROUP BY project"""

WRITE_GOLD_PARTITIONED = "WITH" + SILVER_CTES + """
SELECT strftime(resolved_at, '%Y-%m') AS resolved_month, count(*) AS row_count FROM gold GROUP BY 1"""

GOLD_AS_OF = "WITH" + _silver_ctes(
    "(SELECT * FROM issue_records WHERE exported_at <= TIMESTAMPTZ '2025-12-31 00:00:00+00')") + f"""
SELECT {_SILVER_COLS} FROM gold"""

LANDING_LAG_BY_FILE = """
WITH g AS (SELECT source_file, min(exported_at) AS exported_at, max(ingested_at) AS ingested_at, count(*) AS rows,
                  count(DISTINCT record_no) AS records FROM issue_records GROUP BY source_file)
SELECT source_file, exported_at, ingested_at, (epoch_us(ingested_at) - epoch_us(exported_at)) / 3600000000.0 AS lag_hours,
       rows, records, rows - records AS repeated_rows,
       (epoch_us(ingested_at) - epoch_us(exported_at)) / 3600000000.0 > 24 AS late
FROM g"""

REOPENED_ISSUE_SHARE = "WITH" + CURRENT_ISSUES_CTES + f"""
SELECT issue_type, count(*) AS issues, count(*) FILTER (WHERE coalesce(len(timestamps), 0) >= 2) AS reopened,
       {_pct('count(*) FILTER (WHERE coalesce(len(timestamps), 0) >= 2)', 'count(*)')} AS reopened_pct
FROM cur WHERE id IS NOT NULL GROUP BY issue_type"""

ANALYST_NAME_CONFLICTS = """
WITH el AS (SELECT a.e.id AS aid, a.e.name AS name FROM issue_records, UNNEST(assignee) AS a(e)),
g AS (SELECT aid, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names, count(*) AS element_rows
      FROM el WHERE aid IS NOT NULL GROUP BY aid)
SELECT aid AS assignee_id, CAST(len(names) AS INTEGER) AS name_count, names, element_rows FROM g WHERE len(names) >= 2"""

ISSUE_VERSION_HISTORY = "WITH" + CURRENT_ISSUES_CTES + """,
h AS (SELECT id, count(*) AS versions, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
             list(status ORDER BY exported_at, source_file, record_no) AS statuses
      FROM dedup WHERE id IS NOT NULL GROUP BY id)
SELECT id, CAST(versions AS INTEGER) AS versions, first_exported_at, last_exported_at, statuses,
       statuses[len(statuses)] AS last_status
FROM h"""

STATUS_TRANSITIONS = "WITH" + CURRENT_ISSUES_CTES + """,
v AS (SELECT status AS to_status,
             lag(status) OVER (PARTITION BY id ORDER BY exported_at, source_file, record_no) AS from_status,
             row_number() OVER (PARTITION BY id ORDER BY exported_at, source_file, record_no) AS n
      FROM dedup WHERE id IS NOT NULL)
SELECT from_status, to_status, count(*) AS transitions FROM v WHERE n > 1 GROUP BY 1, 2"""


def _bad_text(field: str) -> str:
    return (f"len(list_filter(timestamps, lambda p: p.{field} IS NOT NULL AND {_parse('p.' + field)} IS NULL)) > 0")


VALIDATE_ISSUE_RECORDS = "WITH" + CURRENT_ISSUES_CTES + f""",
r AS (
  SELECT source_file, record_no, id, 'null_id' AS reason FROM dedup WHERE id IS NULL
  UNION ALL SELECT source_file, record_no, id, 'no_timestamps' FROM dedup WHERE coalesce(len(timestamps), 0) = 0
  UNION ALL SELECT source_file, record_no, id, 'bad_created_at' FROM dedup WHERE coalesce({_bad_text('created_at')}, false)
  UNION ALL SELECT source_file, record_no, id, 'bad_resolved_at' FROM dedup WHERE coalesce({_bad_text('resolved_at')}, false)
  UNION ALL SELECT source_file, record_no, id, 'reversed_period' FROM dedup
    WHERE coalesce(len(list_filter(timestamps, lambda p: {_parse('p.resolved_at')} < {_parse('p.created_at')})) > 0, false)
  UNION ALL SELECT source_file, record_no, id, 'no_sla_target' FROM dedup
    WHERE priority IS NULL OR priority NOT IN ('High', 'Medium', 'Low')
)
SELECT * FROM r"""

SILVER_REJECTION_SUMMARY = "WITH" + SILVER_CTES + f""",
f AS (SELECT t.p.resolved_at AS rt FROM cur c,
        UNNEST(CASE WHEN c.timestamps IS NULL OR len(c.timestamps) = 0 THEN [NULL] ELSE c.timestamps END) AS t(p),
        UNNEST(CASE WHEN c.assignee IS NULL OR len(c.assignee) = 0 THEN [NULL] ELSE c.assignee END) AS a(e))
SELECT 'flattened' AS metric, count(*) AS row_count FROM f
UNION ALL SELECT 'no_resolved_at', count(*) FILTER (WHERE rt IS NULL) FROM f
UNION ALL SELECT 'bad_resolved_at', count(*) FILTER (WHERE rt IS NOT NULL AND {_parse('rt')} IS NULL) FROM f
UNION ALL SELECT 'silver_rows', count(*) FROM silver
UNION ALL SELECT 'null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM silver
UNION ALL SELECT 'not_after_created', count(*) FILTER (WHERE resolved_at <= created_at) FROM silver
UNION ALL SELECT 'no_target', count(*) FILTER (WHERE sla_expected_hours IS NULL) FROM silver
UNION ALL SELECT 'met', count(*) FILTER (WHERE sla_met) FROM silver"""


def _describe(name: str, expr: str) -> str:
    return (f"SELECT '{name}' AS column_name, count({expr}) AS count, avg({expr}) AS mean, stddev_samp({expr}) AS stddev, "
            f"min({expr})::DOUBLE AS min, quantile_cont({expr}, 0.25)::DOUBLE AS p25, "
            f"quantile_cont({expr}, 0.5)::DOUBLE AS p50, quantile_cont({expr}, 0.75)::DOUBLE AS p75, "
            f"max({expr})::DOUBLE AS max FROM issue_records")


DESCRIBE_TABLE = _describe("record_no", "record_no") + "\nUNION ALL\n" + _describe("fields.story_points",
                                                                                 "fields.story_points")

IS_BUSINESS_DAY = "WITH" + HOLIDAY_DATES_CTES + """
SELECT g.d::DATE AS cal_date, CAST(isodow(g.d) - 1 AS INTEGER) AS weekday, g.d::DATE IN (SELECT d FROM hol) AS is_holiday,
       isodow(g.d) <= 5 AND g.d::DATE NOT IN (SELECT d FROM hol) AS is_business_day
FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS g(d)"""

BUSINESS_CALENDAR = "WITH" + HOLIDAY_DATES_CTES + """,
c AS (SELECT g.d::DATE AS cal_date, isodow(g.d) <= 5 AND g.d::DATE NOT IN (SELECT d FROM hol) AS b
      FROM generate_series(DATE '2022-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS g(d))
SELECT cal_date, b AS is_business_day,
       CAST(coalesce(sum(b::INTEGER) OVER (ORDER BY cal_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER)
         AS business_days_before,
       CAST(coalesce(sum(b::INTEGER) OVER (ORDER BY cal_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) * 10
            AS BIGINT) AS business_hours_before
FROM c"""

HOLIDAYS_FOR_YEAR = """
SELECT try_strptime(date, '%Y-%m-%d')::DATE AS holiday_date, localName AS local_name FROM holiday_feed
WHERE countryCode = 'BR' AND year(try_strptime(date, '%Y-%m-%d')) = 2026"""

BACKLOG_BY_DAY = "WITH" + CURRENT_ISSUES_CTES + f""",
pairs AS (
  SELECT c.id, {_parse('t.p.created_at')} AS ca, t.p.resolved_at AS rt, {_parse('t.p.resolved_at')} AS ra
  FROM cur c, UNNEST(c.timestamps) AS t(p) WHERE c.id IS NOT NULL
),
ok AS (SELECT * FROM pairs WHERE ca IS NOT NULL AND (rt IS NULL OR ra IS NOT NULL)),
days AS (SELECT g.d::DATE AS d FROM generate_series(DATE '2023-01-02', DATE '2026-12-30', INTERVAL 1 DAY) AS g(d))
SELECT days.d AS cal_date,
       (SELECT count(DISTINCT id) FROM ok WHERE ca < days.d + 1 AND (ra IS NULL OR ra >= days.d + 1)) AS open_issues,
       (SELECT count(*) FROM ok WHERE ca::DATE = days.d) AS opened,
       (SELECT count(*) FROM ok WHERE ra::DATE = days.d) AS closed
FROM days"""

OPEN_SLA_BREACHES_AS_OF = "WITH" + HOLIDAY_DATES_CTES + "," + CURRENT_ISSUES_CTES + f""",
flat AS (
  SELECT c.id, c.priority, a.e.id AS assignee_id, {_parse('t.p.created_at')} AS created_at,
         {_parse('t.p.resolved_at')} AS ra,
         CASE c.priority WHEN 'High' THEN 24 WHEN 'Medium' THEN 72 WHEN 'Low' THEN 120 END AS target
  FROM cur c, UNNEST(c.timestamps) AS t(p),
       UNNEST(CASE WHEN c.assignee IS NULL OR len(c.assignee) = 0 THEN [NULL] ELSE c.assignee END) AS a(e)
),
base AS (SELECT row_number() OVER () AS rid, * FROM flat
         WHERE ra IS NULL AND created_at IS NOT NULL AND created_at <= TIMESTAMP '2026-12-31 00:00:00' AND target IS NOT NULL),
days AS (
  SELECT b.rid, g.d::DATE AS day, greatest(b.created_at, g.d + INTERVAL 8 HOUR) AS lo,
         least(TIMESTAMP '2026-12-31 00:00:00', g.d + INTERVAL 18 HOUR) AS hi
  FROM base b, generate_series(date_trunc('day', b.created_at), TIMESTAMP '2026-12-31 00:00:00', INTERVAL 1 DAY) AS g(d)
),
busy AS (SELECT rid, sum(CASE WHEN isodow(day) <= 5 AND day NOT IN (SELECT d FROM hol) AND hi > lo
                              THEN epoch_us(hi) - epoch_us(lo) ELSE 0 END) AS us FROM days GROUP BY rid),
s AS (SELECT b.*, CAST(round_even(coalesce(u.us, 0) / 36000000.0, 0) AS BIGINT) AS hh FROM base b LEFT JOIN busy u USING (rid))
SELECT id, priority, assignee_id, created_at, hh / 100.0 AS elapsed_hours, CAST(target AS INTEGER) AS sla_expected_hours,
       (hh - target * 100) / 100.0 AS hours_over
FROM s WHERE hh > target * 100"""

ANALYST_BREACHES_ADJUSTED = "WITH" + SILVER_CTES + """,
verdicts AS (
  SELECT *, CASE WHEN sla_met THEN 0 ELSE 1 END AS breach FROM gold WHERE sla_expected_hours IS NOT NULL
),
rated AS (
  SELECT *, avg(breach) OVER (PARTITION BY priority, issue_type) AS rate FROM verdicts
)
SELECT assignee_id, count(*) AS rows, sum(breach)::BIGINT AS breaches, sum(rate) AS expected_breaches,
       sum(breach) / nullif(sum(rate), 0) AS breach_ratio
FROM rated GROUP BY assignee_id"""

# Hundredths of business hours of each row of ``spans`` (n, start_at, end_at), summed day by day.
_SPAN_HOURS_CTES = """
span_days AS (
  SELECT s.n, g.d::DATE AS day, greatest(s.start_at, g.d + INTERVAL 8 HOUR) AS lo, least(s.end_at, g.d + INTERVAL 18 HOUR) AS hi
  FROM spans s, generate_series(date_trunc('day', s.start_at), date_trunc('day', s.end_at), INTERVAL 1 DAY) AS g(d)
),
span_hours AS (
  SELECT n, round_even(sum(CASE WHEN isodow(day) <= 5 AND day NOT IN (SELECT d FROM hol) AND hi > lo
                                THEN epoch_us(hi) - epoch_us(lo) ELSE 0 END) / 36000000.0, 0) AS hundredths
  FROM span_days GROUP BY n
)"""

TIME_IN_STATUS = "WITH" + HOLIDAY_DATES_CTES + "," + CURRENT_ISSUES_CTES + """,
marked AS (
  SELECT id, status, exported_at, source_file, record_no,
         lag(status) OVER w IS DISTINCT FROM status OR row_number() OVER w = 1 AS starts
  FROM dedup WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY exported_at, source_file, record_no)
),
visits AS (
  SELECT row_number() OVER () AS n, status, exported_at::TIMESTAMP AS start_at,
         lead(exported_at::TIMESTAMP) OVER (PARTITION BY id ORDER BY exported_at, source_file, record_no) AS end_at
  FROM marked WHERE starts
),
spans AS (SELECT * FROM visits WHERE end_at IS NOT NULL),""" + _SPAN_HOURS_CTES + """
SELECT v.status, count(v.end_at) AS ended_visits, coalesce(sum(h.hundredths), 0) / 100.0 AS total_hours,
       median(h.hundredths) / 100.0 AS median_hours, count(*) - count(v.end_at) AS issues_now
FROM visits v LEFT JOIN span_hours h USING (n) GROUP BY v.status"""

RESOLUTION_SURVIVAL_CURVE = "WITH" + HOLIDAY_DATES_CTES + "," + CURRENT_ISSUES_CTES + f""",
pairs AS (
  SELECT row_number() OVER () AS n, priority, p.resolved_at IS NOT NULL AS done, {_parse('p.created_at')} AS start_at,
         CASE WHEN p.resolved_at IS NULL THEN (SELECT max(exported_at)::TIMESTAMP FROM issue_records)
              ELSE {_parse('p.resolved_at')} END AS end_at
  FROM (SELECT priority, unnest(timestamps) AS p FROM cur WHERE priority IN ('High', 'Medium', 'Low'))
),
spans AS (SELECT * FROM pairs WHERE end_at >= start_at),""" + _SPAN_HOURS_CTES + """,
lengths AS (
  SELECT priority, ceil(hundredths / 100)::INTEGER AS hours, count(*) AS periods, count(*) FILTER (WHERE done) AS resolved
  FROM spans JOIN span_hours USING (n) GROUP BY 1, 2
),
risks AS (
  SELECT *, (sum(periods) OVER (PARTITION BY priority ORDER BY hours DESC))::BIGINT AS at_risk FROM lengths
)
SELECT priority, hours, at_risk, resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY priority ORDER BY hours) AS unresolved_share
FROM risks WHERE resolved > 0"""

SQL_BY_QUERY = {
    "analyst_breaches_adjusted": ANALYST_BREACHES_ADJUSTED,
    "time_in_status": TIME_IN_STATUS,
    "resolution_survival_curve": RESOLUTION_SURVIVAL_CURVE,
    "holiday_dates": HOLIDAY_DATES,
    "dedupe_issue_records": DEDUPE_ISSUE_RECORDS,
    "merge_issue_versions": MERGE_ISSUE_VERSIONS,
    "business_hours": BUSINESS_HOURS,
    "build_silver_issues": BUILD_SILVER_ISSUES,
    "build_gold_issues": BUILD_GOLD_ISSUES,
    "silver_compliance_by_priority": SILVER_COMPLIANCE_BY_PRIORITY,
    "gold_compliance_by_priority": GOLD_COMPLIANCE_BY_PRIORITY,
    "assignee_performance": ASSIGNEE_PERFORMANCE,
    "report_avg_sla_by_analyst": REPORT_AVG_SLA_BY_ANALYST,
    "report_avg_sla_by_issue_type": REPORT_AVG_SLA_BY_ISSUE_TYPE,
    "monthly_compliance_by_priority": MONTHLY_COMPLIANCE_BY_PRIORITY,
    "analyst_monthly_workload": ANALYST_MONTHLY_WORKLOAD,
    "unmapped_priority_values": UNMAPPED_PRIORITY_VALUES,
    "compliance_rollup_type_priority": COMPLIANCE_ROLLUP_TYPE_PRIORITY,
    "compliance_pivot_by_type": COMPLIANCE_PIVOT_BY_TYPE,
    "top_slowest_per_priority": TOP_SLOWEST_PER_PRIORITY,
    "analyst_rank_by_type": ANALYST_RANK_BY_TYPE,
    "rolling_compliance_7d": ROLLING_COMPLIANCE_7D,
    "resolution_hours_histogram": RESOLUTION_HOURS_HISTOGRAM,
    "sla_target_what_if": SLA_TARGET_WHAT_IF,
    "exact_resolution_percentiles": EXACT_RESOLUTION_PERCENTILES,
    "analyst_top5_by_month": ANALYST_TOP5_BY_MONTH,
    "issue_fanout_counts": ISSUE_FANOUT_COUNTS,
    "preview_rows": PREVIEW_ROWS,
    "holiday_effect_by_month": HOLIDAY_EFFECT_BY_MONTH,
    "compliance_by_project": COMPLIANCE_BY_PROJECT,
    "write_gold_partitioned": WRITE_GOLD_PARTITIONED,
    "gold_as_of": GOLD_AS_OF,
    "landing_lag_by_file": LANDING_LAG_BY_FILE,
    "reopened_issue_share": REOPENED_ISSUE_SHARE,
    "analyst_name_conflicts": ANALYST_NAME_CONFLICTS,
    "issue_version_history": ISSUE_VERSION_HISTORY,
    "status_transitions": STATUS_TRANSITIONS,
    "validate_issue_records": VALIDATE_ISSUE_RECORDS,
    "silver_rejection_summary": SILVER_REJECTION_SUMMARY,
    "describe_table": DESCRIBE_TABLE,
    "is_business_day": IS_BUSINESS_DAY,
    "business_calendar": BUSINESS_CALENDAR,
    "holidays_for_year": HOLIDAYS_FOR_YEAR,
    "backlog_by_day": BACKLOG_BY_DAY,
    "open_sla_breaches_as_of": OPEN_SLA_BREACHES_AS_OF,
}
