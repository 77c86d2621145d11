r"""DuckDB SQL stating what the jobs return.

Each statement runs over the raw tables registered as views under their own
names (``raw_employees``, ``raw_timesheets``, ``ingest_runs``) and is written
independently of the Spark code, with window functions and plain SQL, so the
tests can compare the two.  Queries whose result is not a pure function of
the raw tables (stream progress, restarts) have no statement here.
"""

# Raw rows with empty strings read as NULL.
_RAW = r"""
e_raw AS (
  SELECT NULLIF(employe_id, '') AS employe_id, NULLIF(branch_id, '') AS branch_id,
         NULLIF(salary, '') AS salary, NULLIF(join_date, '') AS join_date,
         NULLIF(resign_date, '') AS resign_date
  FROM raw_employees),
t_raw AS (
  SELECT NULLIF(timesheet_id, '') AS timesheet_id, NULLIF(employee_id, '') AS employee_id,
         NULLIF("date", '') AS "date", NULLIF(checkin, '') AS checkin, NULLIF(checkout, '') AS checkout
  FROM raw_timesheets)"""

# Typed values under the cast rules (NULL when the text does not convert).
_CONV = _RAW + r""",
e_conv AS (
  SELECT *,
    CASE WHEN regexp_full_match(employe_id, '-?[0-9]+') THEN TRY_CAST(employe_id AS INTEGER) END AS c_employe_id,
    CASE WHEN regexp_full_match(branch_id, '-?[0-9]+') THEN TRY_CAST(branch_id AS INTEGER) END AS c_branch_id,
    CASE WHEN regexp_full_match(salary, '-?[0-9]+') THEN TRY_CAST(salary AS BIGINT) END AS c_salary,
    CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(join_date, '%Y-%m-%d') AS DATE) END AS c_join_date,
    CASE WHEN regexp_full_match(resign_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(resign_date, '%Y-%m-%d') AS DATE) END AS c_resign_date,
    COUNT(*) OVER (PARTITION BY employe_id) AS key_rows
  FROM e_raw),
t_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(checkin, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN string_split(checkin, ':') END AS cin_p,
    CASE WHEN regexp_full_match(checkout, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN string_split(checkout, ':') END AS cout_p
  FROM t_raw),
t_conv AS (
  SELECT timesheet_id, employee_id, "date", checkin, checkout,
    CASE WHEN regexp_full_match(timesheet_id, '-?[0-9]+') THEN TRY_CAST(timesheet_id AS INTEGER) END AS c_timesheet_id,
    CASE WHEN regexp_full_match(employee_id, '-?[0-9]+') THEN TRY_CAST(employee_id AS INTEGER) END AS c_employee_id,
    CASE WHEN regexp_full_match("date", '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END AS c_date,
    CASE WHEN CAST(cin_p[1] AS INT) <= 23 AND CAST(cin_p[2] AS INT) <= 59 AND CAST(cin_p[3] AS INT) <= 59
         THEN CAST(cin_p[1] AS INT) * 3600 + CAST(cin_p[2] AS INT) * 60 + CAST(cin_p[3] AS INT) END AS c_checkin,
    CASE WHEN CAST(cout_p[1] AS INT) <= 23 AND CAST(cout_p[2] AS INT) <= 59 AND CAST(cout_p[3] AS INT) <= 59
         THEN CAST(cout_p[1] AS INT) * 3600 + CAST(cout_p[2] AS INT) * 60 + CAST(cout_p[3] AS INT) END AS c_checkout,
    CASE WHEN (CAST(cin_p[1] AS INT) <= 23 AND CAST(cin_p[2] AS INT) <= 59 AND CAST(cin_p[3] AS INT) <= 59)
           OR (CAST(cin_p[1] AS INT) = 24 AND CAST(cin_p[2] AS INT) = 0 AND CAST(cin_p[3] AS INT) = 0)
         THEN CAST(cin_p[1] AS INT) * 3600 + CAST(cin_p[2] AS INT) * 60 + CAST(cin_p[3] AS INT) END AS s_checkin,
    CASE WHEN (CAST(cout_p[1] AS INT) <= 23 AND CAST(cout_p[2] AS INT) <= 59 AND CAST(cout_p[3] AS INT) <= 59)
           OR (CAST(cout_p[1] AS INT) = 24 AND CAST(cout_p[2] AS INT) = 0 AND CAST(cout_p[3] AS INT) = 0)
         THEN CAST(cout_p[1] AS INT) * 3600 + CAST(cout_p[2] AS INT) * 60 + CAST(cout_p[3] AS INT) END AS s_checkout,
    COUNT(*) OVER (PARTITION BY timesheet_id) AS key_rows
  FROM t_parts),
e_fail AS (
  SELECT *,
    (employe_id IS NOT NULL AND c_employe_id IS NULL) AS f_employe_id,
    (branch_id IS NOT NULL AND c_branch_id IS NULL) AS f_branch_id,
    (salary IS NOT NULL AND c_salary IS NULL) AS f_salary,
    (join_date IS NOT NULL AND c_join_date IS NULL) AS f_join_date,
    (resign_date IS NOT NULL AND c_resign_date IS NULL) AS f_resign_date
  FROM e_conv),
t_fail AS (
  SELECT *,
    (timesheet_id IS NOT NULL AND c_timesheet_id IS NULL) AS f_timesheet_id,
    (employee_id IS NOT NULL AND c_employee_id IS NULL) AS f_employee_id,
    ("date" IS NOT NULL AND c_date IS NULL) AS f_date,
    (checkin IS NOT NULL AND c_checkin IS NULL) AS f_checkin,
    (checkout IS NOT NULL AND c_checkout IS NULL) AS f_checkout,
    (checkin IS NOT NULL AND s_checkin IS NULL) AS s_f_checkin,
    (checkout IS NOT NULL AND s_checkout IS NULL) AS s_f_checkout
  FROM t_conv),
e_cls AS (
  SELECT *, CASE WHEN key_rows > 1 THEN 'DUPLICATE KEY DETECTED'
                 WHEN f_employe_id OR f_branch_id OR f_salary OR f_join_date OR f_resign_date THEN 'DATA TYPE MISMATCH'
            END AS rejected_reason
  FROM e_fail),
t_cls AS (
  SELECT *, CASE WHEN key_rows > 1 THEN 'DUPLICATE KEY DETECTED'
                 WHEN f_timesheet_id OR f_employee_id OR f_date OR f_checkin OR f_checkout THEN 'DATA TYPE MISMATCH'
            END AS rejected_reason
  FROM t_fail),
silver_e AS (
  SELECT c_employe_id AS employee_id, c_branch_id AS branch_id, c_salary AS employee_monthly_salary_amount,
         c_join_date AS employee_join_date, c_resign_date AS employee_resignation_date
  FROM e_cls WHERE rejected_reason IS NULL),
silver_t AS (
  SELECT c_timesheet_id AS timesheet_id, c_employee_id AS employee_id, c_date AS timesheet_date,
    CAST(c_date AS TIMESTAMP) + to_seconds(c_checkin) AS timesheet_checkin_datetime,
    CAST(c_date AS TIMESTAMP) + to_seconds(c_checkout)
      + CASE WHEN c_checkin > c_checkout THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS timesheet_checkout_datetime
  FROM t_cls WHERE rejected_reason IS NULL)"""

# Pattern rules.
_DATE_RULE = r"""(regexp_matches({c}, '\d{{4}}[-\\](0?[1-9]|1[0-2])[-\\](0?[1-9]|[12][0-9]|3[01])')
 OR regexp_matches({c}, '(0?[1-9]|[12][0-9]|3[01])[-\\](0?[1-9]|1[0-2])[-\\]\d{{4}}')
 OR regexp_matches({c}, '(0?[1-9]|[12][0-9]|3[01])[-\\](Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[-\\]\d{{4}}'))"""
_TIME_RULE = r"""regexp_matches({c}, '(0?[0-9]|1[0-9]|2[0-4]):(0?[0-9]|[1-5][0-9]):(0?[0-9]|[1-5][0-9])')"""


def _bad(rule: str, c: str) -> str:
    return f"COALESCE(NOT {rule.format(c=c)}, FALSE)"


_RULES = _CONV + r""",
e_flags AS (
  SELECT employe_id, branch_id, salary, join_date, resign_date,
    """ + _bad("regexp_matches({c}, '[0-9]+')", "employe_id") + r""" AS bad_employe_id,
    """ + _bad("regexp_matches({c}, '[0-9]+')", "branch_id") + r""" AS bad_branch_id,
    """ + _bad("regexp_matches({c}, '[0-9]+')", "salary") + r""" AS bad_salary,
    """ + _bad(_DATE_RULE, "join_date") + r""" AS bad_join_date,
    """ + _bad(_DATE_RULE, "resign_date") + r""" AS bad_resign_date,
    COALESCE(regexp_full_match(trim(salary), '-[0-9]*[1-9][0-9]*'), FALSE) AS negative_salary,
    (employe_id IS NOT NULL AND key_rows > 1) AS duplicate_key,
    c_employe_id, c_branch_id, c_salary, c_join_date, c_resign_date, f_employe_id, f_branch_id, f_salary, f_join_date, f_resign_date
  FROM e_fail),
e_rules AS (
  SELECT *, (bad_employe_id OR bad_branch_id OR bad_salary OR bad_join_date OR bad_resign_date
             OR negative_salary OR duplicate_key) AS rejected,
    CASE WHEN negative_salary THEN 'INVALID SALARY RANGE' WHEN duplicate_key THEN 'DUPLICATE EMPLOYEE ID'
         ELSE 'DATA TYPE MISMATCH' END AS reason
  FROM e_flags),
t_flags AS (
  SELECT timesheet_id, employee_id, "date", checkin, checkout,
    """ + _bad("regexp_matches({c}, '[0-9]+')", "timesheet_id") + r""" AS bad_timesheet_id,
    """ + _bad("regexp_matches({c}, '[0-9]+')", "employee_id") + r""" AS bad_employee_id,
    """ + _bad(_DATE_RULE, '"date"') + r""" AS bad_date,
    """ + _bad(_TIME_RULE, "checkin") + r""" AS bad_checkin,
    """ + _bad(_TIME_RULE, "checkout") + r""" AS bad_checkout,
    (timesheet_id IS NOT NULL AND key_rows > 1) AS duplicate_key,
    c_timesheet_id, c_employee_id, c_date, s_checkin, s_checkout, f_timesheet_id, f_employee_id, f_date, s_f_checkin, s_f_checkout
  FROM t_fail),
t_rules AS (
  SELECT *, (bad_timesheet_id OR bad_employee_id OR bad_date OR bad_checkin OR bad_checkout OR duplicate_key) AS rejected,
    CASE WHEN duplicate_key THEN 'DUPLICATE EMPLOYEE ID' ELSE 'DATA TYPE MISMATCH' END AS reason
  FROM t_flags),
e_strict AS (SELECT * FROM e_rules WHERE NOT rejected OR employe_id IS NULL),
t_strict AS (SELECT * FROM t_rules WHERE NOT rejected OR timesheet_id IS NULL)"""

_ENRICH = _CONV + r""",
enriched AS (
  SELECT t.timesheet_id, t.employee_id, t.timesheet_date, t.timesheet_checkin_datetime, t.timesheet_checkout_datetime,
    e.branch_id, e.employee_monthly_salary_amount, e.employee_join_date, e.employee_resignation_date,
    CAST(COALESCE(date_diff('second', t.timesheet_checkin_datetime, t.timesheet_checkout_datetime), 28800) AS BIGINT)
      AS total_work_duration,
    CASE WHEN date_trunc('month', e.employee_join_date) = date_trunc('month', t.timesheet_date) THEN t.employee_id END
      AS recruited_employee_id,
    CASE WHEN date_trunc('month', e.employee_resignation_date) = date_trunc('month', t.timesheet_date) THEN t.employee_id END
      AS resigned_employee_id
  FROM silver_t t JOIN silver_e e ON t.employee_id = e.employee_id)"""


def _gold_select(source: str, date_col: str = "timesheet_date") -> str:
    return f"""
  SELECT CAST(date_trunc('year', {date_col}) AS DATE) AS year, CAST(date_trunc('month', {date_col}) AS DATE) AS month,
    CAST(branch_id AS INTEGER) AS branch_id,
    CAST(floor(SUM(total_work_duration) / 3600) AS BIGINT) AS total_work_duration_hour,
    CAST(AVG(employee_monthly_salary_amount) AS DOUBLE) AS average_monthly_salary_amount,
    CAST(SUM(employee_monthly_salary_amount) AS BIGINT) AS total_monthly_salary_amount,
    CAST(SUM(employee_monthly_salary_amount) AS DOUBLE) / NULLIF(floor(SUM(total_work_duration) / 3600), 0)
      AS salary_per_hour_amount,
    CAST(COUNT(DISTINCT employee_id) AS INTEGER) AS total_employee_count,
    CAST(COUNT(DISTINCT recruited_employee_id) AS INTEGER) AS total_recruited_employee_count,
    CAST(COUNT(DISTINCT resigned_employee_id) AS INTEGER) AS total_resigned_employee_count
  FROM {source} GROUP BY 1, 2, 3"""


_GOLD = _ENRICH + ",\ngold AS (" + _gold_select("enriched") + ")"

_SIGNED = _RULES + r""",
s_emp AS (
  SELECT c_employe_id AS employee_id, c_branch_id AS branch_id, c_salary AS employee_monthly_salary_amount,
         c_join_date AS employee_join_date, c_resign_date AS employee_resignation_date
  FROM e_strict WHERE NOT (f_employe_id OR f_branch_id OR f_salary OR f_join_date OR f_resign_date)),
s_ts AS (
  SELECT c_timesheet_id AS timesheet_id, c_employee_id AS employee_id, c_date AS timesheet_date,
         s_checkin AS cin, s_checkout AS cout
  FROM t_strict WHERE NOT (f_timesheet_id OR f_employee_id OR f_date OR s_f_checkin OR s_f_checkout)),
s_enriched AS (
  SELECT t.employee_id, t.timesheet_date, e.branch_id, e.employee_monthly_salary_amount,
    CAST(COALESCE(t.cout - t.cin, 28800) AS BIGINT) AS total_work_duration,
    CASE WHEN date_trunc('month', e.employee_join_date) = date_trunc('month', t.timesheet_date) THEN t.employee_id END
      AS recruited_employee_id,
    CASE WHEN date_trunc('month', e.employee_resignation_date) = date_trunc('month', t.timesheet_date) THEN t.employee_id END
      AS resigned_employee_id
  FROM s_ts t JOIN s_emp e ON t.employee_id = e.employee_id),
signed_gold AS (""" + _gold_select("s_enriched") + ")"


def _month_gold(day: str) -> str:
    return _CONV + f""",
m_ts AS (SELECT * FROM silver_t WHERE timesheet_date >= date_trunc('month', DATE '{day}')
         AND timesheet_date < date_trunc('month', DATE '{day}') + INTERVAL 1 MONTH),
m_emp AS (SELECT * FROM silver_e WHERE employee_join_date < date_trunc('month', DATE '{day}') + INTERVAL 1 MONTH),
m_enriched AS (
  SELECT t.employee_id, t.timesheet_date, e.branch_id, e.employee_monthly_salary_amount,
    CAST(COALESCE(date_diff('second', t.timesheet_checkin_datetime, t.timesheet_checkout_datetime), 28800) AS BIGINT)
      AS total_work_duration,
    CASE WHEN date_trunc('month', e.employee_join_date) = date_trunc('month', t.timesheet_date) THEN t.employee_id END
      AS recruited_employee_id,
    CASE WHEN date_trunc('month', e.employee_resignation_date) = date_trunc('month', t.timesheet_date) THEN t.employee_id END
      AS resigned_employee_id
  FROM m_ts t JOIN m_emp e ON t.employee_id = e.employee_id),
month_gold AS (""" + _gold_select("m_enriched") + ")"


_E_COLS = "employe_id, branch_id, salary, join_date, resign_date"
_T_COLS = 'timesheet_id, employee_id, "date", checkin, checkout'
_DAY = "2020-02-29"
_MONTH_DAY = "2020-02-15"


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body


def _day_reject(cols: str, raw: str, slice_col: str, kind: str) -> str:
    # Cast rules over one day's slice only: duplicates are counted within the slice.
    body = _CONV.replace(f"FROM {raw})", f"FROM {raw} WHERE {slice_col} = '{_DAY}')")
    return _with(body, f"SELECT {cols}, rejected_reason FROM {kind}_cls WHERE rejected_reason IS NOT NULL")


def _cast_failures_sql() -> str:
    e = " UNION ALL ".join(
        f"SELECT 'employees' AS table_name, employe_id AS row_key, '{c}' AS column_name, {c} AS raw_value FROM e_fail WHERE key_rows = 1 AND f_{c}"
        for c in ("employe_id", "branch_id", "salary", "join_date", "resign_date")
    )
    t = " UNION ALL ".join(
        f"SELECT 'timesheets', timesheet_id, '{c}', \"{c}\" FROM t_fail WHERE key_rows = 1 AND f_{c}"
        for c in ("timesheet_id", "employee_id", "date", "checkin", "checkout")
    )
    return _with(_CONV, e + " UNION ALL " + t)


def _blockers_sql() -> str:
    e = " UNION ALL ".join(
        f"SELECT 'employees' AS table_name, employe_id AS row_key, '{c}' AS column_name, {c} AS raw_value FROM e_strict WHERE f_{c}"
        for c in ("employe_id", "branch_id", "salary", "join_date", "resign_date")
    )
    t = " UNION ALL ".join(
        f"SELECT 'timesheets', timesheet_id, '{c}', \"{c}\" FROM t_strict WHERE {p}f_{c}"
        for c, p in (("timesheet_id", ""), ("employee_id", ""), ("date", ""), ("checkin", "s_"), ("checkout", "s_"))
    )
    return _with(_RULES, e + " UNION ALL " + t)


_GOLD_ALL = "SELECT * FROM gold"


def _day_ctes(raw: str, slice_col: str) -> str:
    # The cast-rule CTEs over one day's slice of ``raw``, every name prefixed d_.
    names = ["e_raw", "t_raw", "e_conv", "t_parts", "t_conv", "e_fail", "t_fail", "e_cls", "t_cls", "silver_e", "silver_t"]
    day = _CONV.replace(f"FROM {raw})", f"FROM {raw} WHERE {slice_col} = '{_DAY}')")
    for n in names:
        for end in (" ", ")", "\n"):
            day = day.replace(f"FROM {n}{end}", f"FROM d_{n}{end}")
        day = day.replace(f"{n} AS (", f"d_{n} AS (")
    return day


def _merged(kind: str) -> str:
    # Full-refresh silver with day D merged in: rows of D whose key a source
    # row carries are replaced; NULL keys match each other.
    silver, key, date_col = ("silver_e", "employee_id", "employee_join_date") if kind == "e" else (
        "silver_t", "timesheet_id", "timesheet_date")
    return (
        f"SELECT * FROM {silver} s WHERE NOT (s.{date_col} = DATE '{_DAY}' AND EXISTS "
        f"(SELECT 1 FROM d_{silver} d WHERE d.{key} IS NOT DISTINCT FROM s.{key})) "
        f"UNION ALL SELECT * FROM d_{silver}"
    )


def _merge_sql(kind: str) -> str:
    raw, slice_col = ("raw_employees", "join_date") if kind == "e" else ("raw_timesheets", '"date"')
    return _with(_CONV + "," + _day_ctes(raw, slice_col), _merged(kind))


def _daily_refresh_sql() -> str:
    # Tables after a full refresh, then day D through every layer and D's
    # month recomputed as a monthly load over the merged silver tables.
    e_day = _day_ctes("raw_employees", "join_date").replace("d_", "de_")
    t_day = _day_ctes("raw_timesheets", '"date"').replace("d_", "dt_")
    merged = (
        "me AS (" + _merged("e").replace("d_silver_e", "de_silver_e") + "), "
        "mt AS (" + _merged("t").replace("d_silver_t", "dt_silver_t") + ")"
    )
    month = f"date_trunc('month', DATE '{_DAY}')"
    body = (
        f"m_enriched AS (SELECT t.employee_id, t.timesheet_date, e.branch_id, e.employee_monthly_salary_amount, "
        "CAST(COALESCE(date_diff('second', t.timesheet_checkin_datetime, t.timesheet_checkout_datetime), 28800) AS BIGINT) "
        "AS total_work_duration, "
        "CASE WHEN date_trunc('month', e.employee_join_date) = date_trunc('month', t.timesheet_date) THEN t.employee_id END "
        "AS recruited_employee_id, "
        "CASE WHEN date_trunc('month', e.employee_resignation_date) = date_trunc('month', t.timesheet_date) "
        "THEN t.employee_id END AS resigned_employee_id "
        f"FROM mt t JOIN me e ON t.employee_id = e.employee_id "
        f"WHERE t.timesheet_date >= {month} AND t.timesheet_date < {month} + INTERVAL 1 MONTH "
        f"AND e.employee_join_date < {month} + INTERVAL 1 MONTH), "
        "month_gold AS (" + _gold_select("m_enriched") + ")"
    )
    return _with(
        _GOLD + "," + e_day + "," + t_day + "," + merged + "," + body,
        f"SELECT * FROM gold WHERE month IS DISTINCT FROM CAST({month} AS DATE) UNION ALL SELECT * FROM month_gold",
    )


def _monthly_loads_sql() -> str:
    # Every month of the full summary as its own monthly load computes it:
    # shifts of the month, employees who joined before the month ended.
    ctes = _GOLD + r""",
ml_enriched AS (
  SELECT t.employee_id, t.timesheet_date, e.branch_id, e.employee_monthly_salary_amount,
    CAST(COALESCE(date_diff('second', t.timesheet_checkin_datetime, t.timesheet_checkout_datetime), 28800) AS BIGINT)
      AS total_work_duration,
    CASE WHEN date_trunc('month', e.employee_join_date) = date_trunc('month', t.timesheet_date) THEN t.employee_id END
      AS recruited_employee_id,
    CASE WHEN date_trunc('month', e.employee_resignation_date) = date_trunc('month', t.timesheet_date) THEN t.employee_id END
      AS resigned_employee_id
  FROM silver_t t JOIN silver_e e ON t.employee_id = e.employee_id
  WHERE t.timesheet_date IS NOT NULL
    AND e.employee_join_date < date_trunc('month', t.timesheet_date) + INTERVAL 1 MONTH),
monthly AS (""" + _gold_select("ml_enriched") + ")"
    return ctes


_MEASURES = [
    "total_work_duration_hour", "average_monthly_salary_amount", "total_monthly_salary_amount",
    "salary_per_hour_amount", "total_employee_count", "total_recruited_employee_count", "total_resigned_employee_count",
]


def _monthly_vs_full_sql() -> str:
    differs = " OR ".join(f"f.{m} IS DISTINCT FROM m.{m}" for m in _MEASURES)
    return _with(
        _monthly_loads_sql(),
        "SELECT COALESCE(f.year, m.year) AS year, COALESCE(f.month, m.month) AS month, "
        "COALESCE(f.branch_id, m.branch_id) AS branch_id, f.total_employee_count AS full_employee_count, "
        "m.total_employee_count AS month_employee_count, f.total_work_duration_hour AS full_hours, "
        "m.total_work_duration_hour AS month_hours "
        "FROM (SELECT *, TRUE AS present FROM gold) f FULL OUTER JOIN (SELECT *, TRUE AS present FROM monthly) m "
        "ON f.year IS NOT DISTINCT FROM m.year AND f.month IS NOT DISTINCT FROM m.month "
        "AND f.branch_id IS NOT DISTINCT FROM m.branch_id "
        f"WHERE f.present IS NULL OR m.present IS NULL OR {differs}",
    )


def _serving_month_sql() -> str:
    return _with(
        _GOLD + "," + _month_gold(_MONTH_DAY)[len(_CONV):].lstrip(","),
        f"SELECT * FROM gold WHERE month IS DISTINCT FROM CAST(date_trunc('month', DATE '{_MONTH_DAY}') AS DATE) "
        "UNION ALL SELECT * FROM month_gold",
    )


# Each logged run with the date it would load and whether its target exists.
_RUN_DATES = r"""
SELECT run_id,
  CASE WHEN start_time IS NULL THEN DATE '2000-01-01'
       WHEN regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') AS DATE) END AS run_date,
  full_refresh AS is_full,
  COALESCE((layer, model) IN (('bronze_layer', 'employees'), ('bronze_layer', 'timesheets'),
    ('reject_layer', 'employees'), ('reject_layer', 'timesheets'), ('silver_layer', 'employees'),
    ('silver_layer', 'timesheets'), ('gold_layer', 'sum_branch_monthly')), FALSE) AS known
FROM ingest_runs"""


def _changes_sql(earlier: str, later: str = _with(_GOLD, _GOLD_ALL)) -> str:
    """Branch-months whose figures differ between two gold tables."""
    return f"""
WITH earlier AS ({earlier}),
later AS ({later})
SELECT COALESCE(b.year, a.year) AS year, COALESCE(b.month, a.month) AS month, COALESCE(b.branch_id, a.branch_id) AS branch_id,
  b.total_work_duration_hour AS hours_before, a.total_work_duration_hour AS hours_after,
  b.total_monthly_salary_amount AS salary_before, a.total_monthly_salary_amount AS salary_after,
  b.total_employee_count AS employees_before, a.total_employee_count AS employees_after
FROM (SELECT *, TRUE AS present FROM earlier) b FULL OUTER JOIN (SELECT *, TRUE AS present FROM later) a
  ON b.month IS NOT DISTINCT FROM a.month AND b.branch_id IS NOT DISTINCT FROM a.branch_id
WHERE b.present IS NULL OR a.present IS NULL
  OR b.total_work_duration_hour IS DISTINCT FROM a.total_work_duration_hour
  OR b.total_monthly_salary_amount IS DISTINCT FROM a.total_monthly_salary_amount
  OR b.total_employee_count IS DISTINCT FROM a.total_employee_count
  OR b.total_recruited_employee_count IS DISTINCT FROM a.total_recruited_employee_count
  OR b.total_resigned_employee_count IS DISTINCT FROM a.total_resigned_employee_count"""


def _rewritten(c: str) -> str:
    # Real dates in another known format, as YYYY-MM-DD.
    formats = {
        r"[0-9]{4}[-\\][0-9]{1,2}[-\\][0-9]{1,2}": "%Y-%m-%d",
        r"[0-9]{1,2}[-\\][0-9]{1,2}[-\\][0-9]{4}": "%d-%m-%Y",
        r"[0-9]{1,2}[-\\](Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[-\\][0-9]{4}": "%d-%b-%Y",
    }
    cases = " ".join(
        f"WHEN regexp_full_match({c}, '{shape}') THEN strftime(try_strptime(replace({c}, '\\', '-'), '{form}'), '%Y-%m-%d')"
        for shape, form in formats.items()
    )
    return f"COALESCE(CASE {cases} END, {c}) AS {c}"


_REPAIRED_RAW = _RAW.replace("e_raw AS", "e_all AS").replace("t_raw AS", "t_all AS") + f""",
e_raw AS (SELECT DISTINCT employe_id, branch_id, salary, {_rewritten("join_date")}, {_rewritten("resign_date")} FROM e_all),
t_raw AS (SELECT DISTINCT timesheet_id, employee_id, {_rewritten('"date"')}, checkin, checkout FROM t_all)"""


QUERIES: dict[str, str] = {
    "land_employees": _with(_RAW, f"SELECT {_E_COLS} FROM e_raw"),
    "land_timesheets": _with(_RAW, f"SELECT {_T_COLS} FROM t_raw"),
    "land_employees_day": _with(_RAW, f"SELECT {_E_COLS} FROM e_raw WHERE join_date = '{_DAY}'"),
    "land_timesheets_day": _with(_RAW, f"SELECT {_T_COLS} FROM t_raw WHERE \"date\" = '{_DAY}'"),
    "quarantine_employees": _with(_CONV, f"SELECT {_E_COLS}, rejected_reason FROM e_cls WHERE rejected_reason IS NOT NULL"),
    "quarantine_timesheets": _with(_CONV, f"SELECT {_T_COLS}, rejected_reason FROM t_cls WHERE rejected_reason IS NOT NULL"),
    "quarantine_employees_day": _day_reject(_E_COLS, "raw_employees", "join_date", "e"),
    "quarantine_timesheets_day": _day_reject(_T_COLS, "raw_timesheets", '"date"', "t"),
    "quarantine_employees_rules": _with(_RULES, f"SELECT {_E_COLS}, reason AS rejected_reason FROM e_rules WHERE rejected"),
    "quarantine_timesheets_rules": _with(_RULES, f"SELECT {_T_COLS}, reason AS rejected_reason FROM t_rules WHERE rejected"),
    "rejected_employees_report": _with(_RULES, "SELECT employe_id, reason AS rejected_reason FROM e_rules WHERE rejected"),
    "conform_employees": _with(_CONV, "SELECT * FROM silver_e"),
    "conform_timesheets": _with(_CONV, "SELECT * FROM silver_t"),
    "merge_employees_day": _merge_sql("e"),
    "merge_timesheets_day": _merge_sql("t"),
    "daily_refresh": _daily_refresh_sql(),
    "daily_refresh_restart": _daily_refresh_sql(),
    "enrich_shifts": _with(_ENRICH, "SELECT * FROM enriched"),
    "orphan_shifts": _with(
        _CONV, "SELECT * FROM silver_t t WHERE NOT EXISTS (SELECT 1 FROM silver_e e WHERE e.employee_id = t.employee_id)"
    ),
    "branch_monthly": _with(_GOLD, _GOLD_ALL),
    "full_refresh": _with(_GOLD, _GOLD_ALL),
    "publish_serving": _with(_GOLD, _GOLD_ALL),
    "serving_rate_report": _with(_GOLD, "SELECT year, month, salary_per_hour_amount FROM gold"),
    "branch_rate_report": _with(
        _GOLD, "SELECT year, month, branch_id, round(salary_per_hour_amount, 2) AS salary_per_hour_amount "
        "FROM gold WHERE branch_id = 1 ORDER BY month"
    ),
    "branch_monthly_signed": _with(_SIGNED, "SELECT * FROM signed_gold"),
    "branch_month_refresh": _with(_month_gold(_MONTH_DAY), "SELECT * FROM month_gold"),
    "publish_serving_month": _serving_month_sql(),
    "monthly_vs_full_diff": _monthly_vs_full_sql(),
    "strict_cast_blockers": _blockers_sql(),
    "cast_failures": _cast_failures_sql(),
    "employee_rule_flags": _with(
        _RULES,
        f"SELECT {_E_COLS}, bad_employe_id, bad_branch_id, bad_salary, bad_join_date, bad_resign_date, "
        "negative_salary, duplicate_key, rejected FROM e_rules",
    ),
    "timesheet_rule_flags": _with(
        _RULES,
        f"SELECT {_T_COLS}, bad_timesheet_id, bad_employee_id, bad_date, bad_checkin, bad_checkout, "
        "duplicate_key, rejected FROM t_rules",
    ),
    "duplicate_keys": _with(
        _RAW,
        "SELECT 'employees' AS table_name, employe_id AS key_text, COUNT(*) AS row_count, "
        f"COUNT(DISTINCT ({_E_COLS})) AS distinct_rows FROM e_raw GROUP BY employe_id HAVING COUNT(*) > 1 "
        "UNION ALL SELECT 'timesheets', timesheet_id, COUNT(*), "
        f"COUNT(DISTINCT ({_T_COLS})) FROM t_raw GROUP BY timesheet_id HAVING COUNT(*) > 1",
    ),
    "layer_reconciliation": _with(
        _CONV,
        "SELECT 'employees' AS table_name, (SELECT COUNT(*) FROM e_raw) AS bronze_rows, "
        "(SELECT COUNT(*) FROM e_cls WHERE rejected_reason IS NOT NULL) AS rejected_rows, "
        "(SELECT COUNT(*) FROM silver_e) AS silver_rows UNION ALL "
        "SELECT 'timesheets', (SELECT COUNT(*) FROM t_raw), "
        "(SELECT COUNT(*) FROM t_cls WHERE rejected_reason IS NOT NULL), (SELECT COUNT(*) FROM silver_t)",
    ),
    "reject_reason_counts": _with(
        _RULES,
        "SELECT 'employees' AS table_name, 'cast' AS variant, rejected_reason, COUNT(*) AS rejected_rows "
        "FROM e_cls WHERE rejected_reason IS NOT NULL GROUP BY ALL "
        "UNION ALL SELECT 'timesheets', 'cast', rejected_reason, COUNT(*) FROM t_cls "
        "WHERE rejected_reason IS NOT NULL GROUP BY ALL "
        "UNION ALL SELECT 'employees', 'pattern', reason, COUNT(*) FROM e_rules WHERE rejected GROUP BY ALL "
        "UNION ALL SELECT 'timesheets', 'pattern', reason, COUNT(*) FROM t_rules WHERE rejected GROUP BY ALL",
    ),
    "reject_rate_by_day": _with(
        _CONV,
        "SELECT 'employees' AS table_name, CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(join_date, '%Y-%m-%d') AS DATE) END AS slice_date, COUNT(*) AS row_count, "
        "COUNT(rejected_reason) AS rejected_count FROM e_cls GROUP BY ALL UNION ALL "
        "SELECT 'timesheets', CASE WHEN regexp_full_match(\"date\", '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(\"date\", '%Y-%m-%d') AS DATE) END, COUNT(*), COUNT(rejected_reason) "
        "FROM t_cls GROUP BY ALL",
    ),
    "late_shift_months": r"""
WITH r AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date,
    CAST(date_trunc('month', CASE WHEN regexp_full_match(NULLIF("date", ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END) AS DATE) AS month
  FROM raw_timesheets)
SELECT landing_date, month, COUNT(*) AS row_count,
  month < CAST(date_trunc('month', landing_date) AS DATE) AS late
FROM r WHERE month IS NOT NULL GROUP BY ALL""",
    "resolve_run_dates": _RUN_DATES,
    "missed_loads": f"""
WITH runs AS (SELECT l.*, r.run_date, r.known FROM ingest_runs l JOIN ({_RUN_DATES}) r ON r.run_id = l.run_id),
daily AS (SELECT * FROM runs WHERE NOT full_refresh AND start_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(run_date), MAX(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM daily WHERE known),
expected AS (
  SELECT layer, model, run_date FROM days, (VALUES ('bronze_layer', 'employees'), ('bronze_layer', 'timesheets'),
    ('reject_layer', 'employees'), ('reject_layer', 'timesheets'), ('silver_layer', 'employees'),
    ('silver_layer', 'timesheets'), ('gold_layer', 'sum_branch_monthly')) t(layer, model))
SELECT layer, model, run_date,
  (SELECT COUNT(*) FROM daily d WHERE NOT d.known AND d.run_date = x.run_date AND lower(d.layer) = x.layer AND lower(d.model) = x.model) AS failed_runs,
  EXISTS (SELECT 1 FROM runs f WHERE f.full_refresh AND f.known AND f.layer = x.layer AND f.model = x.model
    AND CAST(timezone('UTC', f.requested_at) AS DATE) > x.run_date) AS covered_later
FROM expected x WHERE NOT EXISTS (
  SELECT 1 FROM daily d WHERE d.known AND d.layer = x.layer AND d.model = x.model AND d.run_date = x.run_date)""",
    "variant_gold_diff": _with(
        _GOLD + "," + _SIGNED[len(_CONV):].lstrip(",").replace(_RAW, ""),
        "SELECT COALESCE(g.year, s.year) AS year, COALESCE(g.month, s.month) AS month, "
        "COALESCE(g.branch_id, s.branch_id) AS branch_id, g.total_work_duration_hour AS hours_rollover, "
        "s.total_work_duration_hour AS hours_signed, g.salary_per_hour_amount AS rate_rollover, "
        "s.salary_per_hour_amount AS rate_signed "
        "FROM (SELECT *, TRUE AS present FROM gold) g FULL OUTER JOIN (SELECT *, TRUE AS present FROM signed_gold) s "
        "ON g.year IS NOT DISTINCT FROM s.year AND g.month IS NOT DISTINCT FROM s.month "
        "AND g.branch_id IS NOT DISTINCT FROM s.branch_id "
        "WHERE g.present IS NULL OR s.present IS NULL "
        "OR g.total_work_duration_hour IS DISTINCT FROM s.total_work_duration_hour "
"OR g.salary_per_hour_amount IS DISTINCT FROM s.salary_per_hour_amount",
    ),
    "catch_up_deliveries": _changes_sql(
        _with(_GOLD, _GOLD_ALL).replace("FROM raw_timesheets", "FROM raw_timesheets WHERE landed_at < TIMESTAMPTZ '2020-10-01 00:00:00+00'")
    ),
    "repair_rejects": _changes_sql(_with(_GOLD, _GOLD_ALL), _with(_GOLD.replace(_RAW, _REPAIRED_RAW), _GOLD_ALL)),
    "payroll_exceptions": _with(_CONV + """,
numbered AS (SELECT *, row_number() OVER () AS n FROM silver_t),
overlapping AS (
  SELECT a.n, COUNT(*) AS c FROM numbered a JOIN numbered b ON a.employee_id = b.employee_id AND a.n <> b.n
    AND a.timesheet_date BETWEEN b.timesheet_date - 1 AND b.timesheet_date + 1
    AND a.timesheet_checkin_datetime < b.timesheet_checkout_datetime AND b.timesheet_checkin_datetime < a.timesheet_checkout_datetime
    AND a.timesheet_checkout_datetime IS NOT NULL AND b.timesheet_checkin_datetime IS NOT NULL
  GROUP BY a.n),
judged AS (
  SELECT s.* EXCLUDE (n), (timesheet_checkin_datetime IS NULL OR timesheet_checkout_datetime IS NULL) AS missing_time,
    EXISTS (SELECT 1 FROM silver_e e WHERE e.employee_id = s.employee_id)
      AND NOT EXISTS (SELECT 1 FROM silver_e e WHERE e.employee_id = s.employee_id
        AND COALESCE(s.timesheet_date >= e.employee_join_date, TRUE) AND COALESCE(s.timesheet_date <= e.employee_resignation_date, TRUE))
      AS outside_employment,
    COALESCE(c, 0) AS overlap_count
  FROM numbered s LEFT JOIN overlapping o ON o.n = s.n)""",
        "SELECT * FROM judged WHERE missing_time OR outside_employment OR overlap_count > 0",
    ),
    "employee_monthly_pay": _with(
        _CONV + """,
shifts AS (
  SELECT t.*, e.branch_id, e.employee_monthly_salary_amount,
    COALESCE(date_diff('second', timesheet_checkin_datetime, timesheet_checkout_datetime), 28800) AS seconds
  FROM silver_t t JOIN silver_e e ON e.employee_id = t.employee_id),
months AS (
  SELECT CAST(date_trunc('month', timesheet_date) AS DATE) AS month, employee_id, branch_id, employee_monthly_salary_amount,
    COUNT(*) AS shift_count,
    COUNT(*) FILTER (timesheet_checkin_datetime IS NULL OR timesheet_checkout_datetime IS NULL) AS assumed_shift_count,
    CAST(floor(SUM(seconds) / 3600) AS BIGINT) AS total_work_duration_hour
  FROM shifts GROUP BY ALL)""",
        "SELECT *, CAST(employee_monthly_salary_amount AS DOUBLE) / NULLIF(total_work_duration_hour, 0) AS salary_per_hour_amount FROM months",
    ),
    "branch_turnover": _with(_CONV + """,
people AS (
  SELECT * FROM silver_e WHERE employee_join_date IS NOT NULL
    AND (employee_resignation_date IS NULL OR employee_resignation_date >= employee_join_date)),
spans AS (
  SELECT branch_id, date_trunc('month', MIN(employee_join_date)) AS first,
    date_trunc('month', GREATEST(MAX(employee_join_date), COALESCE(MAX(employee_resignation_date), MAX(employee_join_date)))) AS last
  FROM people GROUP BY branch_id),
months AS (SELECT branch_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
counted AS (
  SELECT m.branch_id, m.month,
    COUNT(*) FILTER (employee_join_date < m.month AND (employee_resignation_date IS NULL OR employee_resignation_date >= m.month)) AS opening_count,
    COUNT(*) FILTER (date_trunc('month', employee_join_date) = m.month) AS hired_count,
    COUNT(*) FILTER (date_trunc('month', employee_resignation_date) = m.month) AS resigned_count
  FROM months m JOIN people p ON p.branch_id IS NOT DISTINCT FROM m.branch_id GROUP BY m.branch_id, m.month)""",
        "SELECT *, opening_count + hired_count - resigned_count AS closing_count FROM counted",
    ),
    "hourly_staffing": _with(
        _ENRICH + """,
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', timesheet_checkin_datetime), timesheet_checkout_datetime, INTERVAL 1 HOUR)) AS work_hour
  FROM enriched WHERE timesheet_checkin_datetime < timesheet_checkout_datetime)""",
        "SELECT branch_id, work_hour, COUNT(DISTINCT employee_id) AS employee_count, "
        "CAST(SUM(date_diff('second', GREATEST(work_hour, timesheet_checkin_datetime), "
        "LEAST(work_hour + INTERVAL 1 HOUR, timesheet_checkout_datetime))) AS BIGINT) AS worked_seconds "
        "FROM hours WHERE work_hour < timesheet_checkout_datetime GROUP BY branch_id, work_hour",
    ),
    "idle_payroll": _with(
        _CONV + """,
months AS (SELECT DISTINCT CAST(date_trunc('month', timesheet_date) AS DATE) AS month FROM silver_t WHERE timesheet_date IS NOT NULL)""",
        "SELECT m.month, e.employee_id, e.branch_id, e.employee_monthly_salary_amount FROM months m JOIN silver_e e "
        "ON date_trunc('month', e.employee_join_date) <= m.month "
        "AND COALESCE(date_trunc('month', e.employee_resignation_date) >= m.month, TRUE) "
        "WHERE COALESCE(e.employee_resignation_date >= e.employee_join_date, TRUE) AND NOT EXISTS (SELECT 1 FROM silver_t t "
        "WHERE t.employee_id = e.employee_id AND date_trunc('month', t.timesheet_date) = m.month)",
    ),
}
