"""Reference SQL (DuckDB dialect) for the jobs in ``queries``, written from the
definitions rather than from the Spark plans.

Each constant is a complete query over views named after the raw tables
(``products``, ``product_returns``, ``return_statuses``, ``status_updates``,
``calendar_days``). The SQL takes the direct route on purpose: it builds the
daily panel with a range join and counts subjects from it, so that comparing
it with the Spark jobs also checks their shortcuts (per-key reductions, the
day-table lookups, prefix sums instead of recursion).
"""

from __future__ import annotations

_DATE_OK = "regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
_PARSE = "CASE WHEN " + _DATE_OK + " THEN try_strptime(trim({c}), '%m/%d/%Y')::DATE END"
_BLANK = "({c} IS NULL OR trim({c}) = '')"
_INVALID = "(NOT " + _BLANK + " AND (" + _PARSE + ") IS NULL)"

# Unicode white space for RE2: ASCII space class, vertical tab, NEL and the Z separators.
_WS = r"[\s\x0B\x{85}\p{Z}]"
_CATEGORY_KEY = (
    "lower(regexp_replace(regexp_replace({c}, '" + _WS + "+', ' ', 'g'), '^ | $', '', 'g'))")
_STATE_KEY = "lower(regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g'))"


def _div0(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a})::DOUBLE / ({b})::DOUBLE END)"


TYPED_CTES = f"""
typed_returns AS (
  SELECT DISTINCT return_id, {_PARSE.format(c='return_date')} AS return_date,
         product_id, state, abbreviation, ingested_at
  FROM product_returns
  WHERE return_id IS NOT NULL AND NOT {_INVALID.format(c='return_date')}
),
typed_statuses AS (
  SELECT DISTINCT return_id, status, {_PARSE.format(c='completion_date')} AS completion_date, updated_at
  FROM return_statuses
  WHERE return_id IS NOT NULL AND NOT {_INVALID.format(c='completion_date')}
),
typed_products AS (
  SELECT DISTINCT product_id, category, sub_category FROM products
)"""

PANEL_CTES = TYPED_CTES + f""",
joined AS (
  SELECT r.product_id, r.return_id, r.return_date, r.state, p.category, p.sub_category,
         s.status, s.completion_date
  FROM typed_products p
  LEFT JOIN typed_returns r ON p.product_id = r.product_id
  LEFT JOIN typed_statuses s ON r.return_id = s.return_id
),
singles AS (
  SELECT * FROM joined
  WHERE product_id IN (
    SELECT product_id FROM joined WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) = 1)
),
recoded AS (
  SELECT product_id, return_id, return_date, state, category, sub_category,
         CASE WHEN status = 'Open' THEN 'inshelf' WHEN status = 'Closed' THEN 'sold' END AS status,
         completion_date
  FROM singles
),
windowed AS (
  SELECT *, coalesce(completion_date, DATE '2024-09-30') AS end_date FROM recoded
),
panel AS (
  SELECT c.cal_day, w.return_date, w.completion_date, c.is_holiday, c.is_weekend,
         CAST(date_diff('day', w.return_date, c.cal_day) AS INTEGER) AS aging_days,
         CAST(coalesce(sum(CASE WHEN c.is_holiday = 0 AND c.is_weekend = 0 THEN 1 ELSE 0 END) OVER (
             PARTITION BY w.product_id ORDER BY c.cal_day
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS aging_days_exclude_holidays,
         w.product_id, w.return_id, w.state, w.category, w.sub_category, w.status, w.end_date
  FROM windowed w JOIN calendar_days c ON c.cal_day BETWEEN w.return_date AND w.end_date
),
durations AS (
  SELECT product_id, any_value(status) AS status, any_value(category) AS category, any_value(sub_category) AS sub_category,
         any_value(state) AS state, any_value(return_date) AS return_date,
         min(aging_days) AS first_age, max(aging_days) AS last_age,
         max(aging_days_exclude_holidays) AS business_last_age
  FROM panel GROUP BY product_id
)"""

TYPED_RETURNS_SQL = "WITH" + TYPED_CTES + "\nSELECT * FROM typed_returns"
TYPED_STATUSES_SQL = "WITH" + TYPED_CTES + "\nSELECT * FROM typed_statuses"
TYPED_PRODUCTS_SQL = "WITH" + TYPED_CTES + "\nSELECT * FROM typed_products"

PRODUCT_MASTER_SQL = "WITH" + TYPED_CTES + f""",
keyed AS (
  SELECT product_id, {_CATEGORY_KEY.replace('{c}', 'category')} AS cat, {_CATEGORY_KEY.replace('{c}', 'sub_category')} AS sub
  FROM typed_products
),
versions AS (
  SELECT product_id, count(*) AS n_versions,
         CASE WHEN count(DISTINCT cat) = 1 THEN any_value(cat) END AS cat, CASE WHEN count(DISTINCT sub) = 1 THEN any_value(sub) END AS sub
  FROM keyed GROUP BY product_id
),
ranked AS (
  SELECT sub, cat, row_number() OVER (PARTITION BY sub ORDER BY count(*) DESC, cat) AS place
  FROM keyed WHERE sub IS NOT NULL AND cat IS NOT NULL GROUP BY sub, cat
)
SELECT v.product_id, coalesce(v.cat, r.cat) AS category_key, v.sub AS sub_category_key,
       CASE WHEN v.cat IS NOT NULL THEN 'own' WHEN r.cat IS NOT NULL THEN 'sub_category' ELSE 'none' END AS category_source, v.n_versions
FROM versions v LEFT JOIN ranked r ON r.sub = v.sub AND r.place = 1"""

REJECTED_ROWS_SQL = f"""
SELECT 'product_returns' AS source_table,
       CASE WHEN return_id IS NULL THEN 'null_key' ELSE 'bad_date' END AS reason,
       return_id, return_date AS raw_date
FROM product_returns WHERE return_id IS NULL OR {_INVALID.format(c='return_date')}
UNION ALL
SELECT 'return_statuses', CASE WHEN return_id IS NULL THEN 'null_key' ELSE 'bad_date' END,
       return_id, completion_date
FROM return_statuses WHERE return_id IS NULL OR {_INVALID.format(c='completion_date')}
"""

RETURNED_PRODUCTS_SQL = "WITH" + PANEL_CTES + "\nSELECT * FROM joined"
SINGLE_RETURN_PRODUCTS_SQL = "WITH" + PANEL_CTES + "\nSELECT * FROM singles"
STATUS_RECODE_SQL = "WITH" + PANEL_CTES + "\nSELECT * FROM recoded"
OBSERVATION_WINDOW_SQL = "WITH" + PANEL_CTES + """
SELECT product_id, return_id, return_date, completion_date, end_date, status FROM windowed"""
CALENDAR_EXPAND_SQL = "WITH" + PANEL_CTES + """
SELECT product_id, cal_day, return_date, end_date, is_holiday, is_weekend FROM panel"""
AGING_DAYS_SQL = "WITH" + PANEL_CTES + "\nSELECT product_id, cal_day, return_date, aging_days FROM panel"
BUSINESS_DAY_AGING_SQL = "WITH" + PANEL_CTES + """
SELECT product_id, cal_day, aging_days_exclude_holidays FROM panel"""
DAILY_AGING_PANEL_SQL = "WITH" + PANEL_CTES + """
SELECT cal_day, return_date, completion_date, is_holiday, is_weekend, aging_days,
       aging_days_exclude_holidays, product_id, return_id, state, category, sub_category, status
FROM panel"""
SUBJECT_DURATIONS_SQL = "WITH" + PANEL_CTES + """
SELECT product_id, status, CAST(first_age AS INTEGER) AS first_age, CAST(last_age AS INTEGER) AS last_age
FROM durations"""

_EVENT_DURATIONS = """
SELECT product_id, max(aging_days) AS aging_days FROM panel
WHERE lower(trim(status)) = 'sold'
  AND product_id NOT IN (SELECT product_id FROM panel WHERE status = 'inshelf')
GROUP BY product_id"""
_CENSORED_DURATIONS = """
SELECT product_id, max(aging_days) AS aging_days FROM panel
WHERE lower(trim(status)) = 'inshelf' GROUP BY product_id"""

EVENT_DURATIONS_SQL = "WITH" + PANEL_CTES + _EVENT_DURATIONS
CENSORED_DURATIONS_SQL = "WITH" + PANEL_CTES + _CENSORED_DURATIONS
INITIAL_POPULATION_SQL = "WITH" + PANEL_CTES + """
SELECT CAST(count(DISTINCT product_id) AS BIGINT) AS n_subjects FROM panel"""
EVENT_COUNTS_BY_DAY_SQL = "WITH" + PANEL_CTES + f""",
ev AS ({_EVENT_DURATIONS})
SELECT aging_days, CAST(count(DISTINCT product_id) AS BIGINT) AS n_events FROM ev GROUP BY aging_days"""
CENSORED_COUNTS_BY_DAY_SQL = "WITH" + PANEL_CTES + f""",
ce AS ({_CENSORED_DURATIONS})
SELECT aging_days, CAST(count(DISTINCT product_id) AS BIGINT) AS n_censored FROM ce GROUP BY aging_days"""


def _daily_ctes(age: str = "aging_days", first: str = "first_age", last: str = "last_age",
                group: str | None = None, source: str = "durations") -> str:
    """Observations, risk table and all KM/NA columns over ``source`` rows,
    optionally per ``group`` expression (a null group is a group).

    The axis is every age of the panel (for calendar ages) or every working age
    from 0 to the subject's last (for working days), per group.
    """
    g = group or "NULL"
    part = "PARTITION BY g" if group else ""
    panel_age = "aging_days" if age == "aging_days" else "aging_days_exclude_holidays"
    axis = f"SELECT DISTINCT d.g, p.{panel_age} AS age FROM panel p JOIN subj d USING (product_id)"
    return f""",
subj AS (SELECT *, {g} AS g FROM {source}),
pop AS (SELECT g, count(DISTINCT product_id) AS population FROM subj GROUP BY g),
ev AS (SELECT g, {last} AS age, count(DISTINCT product_id) AS d FROM subj WHERE status = 'sold' GROUP BY ALL),
ce AS (SELECT g, {last} AS age, count(DISTINCT product_id) AS c FROM subj WHERE status = 'inshelf' GROUP BY ALL),
axis AS ({axis}),
obs AS (
  SELECT a.g, row_number() OVER ({part.replace('g', 'a.g')} ORDER BY a.age) AS row_num, CAST(a.age AS INTEGER) AS age,
         CAST(coalesce(ev.d, 0) AS BIGINT) AS n_events, CAST(coalesce(ce.c, 0) AS BIGINT) AS n_censored
  FROM axis a
  LEFT JOIN ev ON a.g IS NOT DISTINCT FROM ev.g AND a.age = ev.age
  LEFT JOIN ce ON a.g IS NOT DISTINCT FROM ce.g AND a.age = ce.age
),
obs_pop AS (
  SELECT o.*, CASE WHEN o.row_num = 1 THEN CAST(p.population AS BIGINT) END AS population
  FROM obs o JOIN pop p ON o.g IS NOT DISTINCT FROM p.g
),
risk AS (
  SELECT g, row_num, age, n_events, n_censored,
         CAST(max(population) OVER ({part}) - coalesce(sum(n_events + n_censored) OVER (
             {part} ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n_at_risk
  FROM obs_pop
),
km AS (
  SELECT *,
    product(CASE WHEN row_num = 1 THEN 1.0 ELSE (n_at_risk - n_events)::DOUBLE / (n_at_risk + 1e-10) END)
      OVER ({part} ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival,
    product(1.0 - {_div0('n_events', 'n_at_risk')})
      OVER ({part} ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival_std,
    sum({_div0('n_events', 'n_at_risk::DOUBLE * (n_at_risk - n_events)')})
      OVER ({part} ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gw,
    sum({_div0('n_events', 'n_at_risk')})
      OVER ({part} ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_hazard,
    sum({_div0('(n_at_risk - n_events)::DOUBLE * n_events', '(n_at_risk - 1)::DOUBLE * n_at_risk * n_at_risk')})
      OVER ({part} ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hazard_var
  FROM risk
),
km2 AS (
  SELECT *, survival * survival * gw AS survival_var, sqrt(survival * survival * gw) AS survival_se,
         ln(-ln(survival + 1e-8) + 1e-8) AS loglog,
         {_div0('sqrt(survival * survival * gw)', 'ln(survival + 1e-8)')} AS loglog_se
  FROM km
),
km3 AS (
  SELECT *, 1.96 * survival_se AS linear_margin,
         loglog + 1.96 * loglog_se AS loglog_plus, loglog - 1.96 * loglog_se AS loglog_minus,
         exp(-exp(loglog + 1.96 * loglog_se)) AS loglog_upper,
         exp(-exp(loglog - 1.96 * loglog_se)) AS loglog_lower,
         {_div0('sqrt(hazard_var)', 'cum_hazard')} AS hr
  FROM km2
),
report AS (
  SELECT g, row_num, age AS {age}, n_at_risk, n_events, n_censored, survival, survival_var, survival_se,
         linear_margin, least(1.0, survival + linear_margin) AS linear_upper,
         greatest(0.0, survival - linear_margin) AS linear_lower,
         loglog, loglog_se, loglog_plus, loglog_minus, loglog_upper, loglog_lower,
         CASE WHEN age = 0 THEN 0.0 ELSE (loglog_upper - loglog_lower) / 2 END AS loglog_margin,
         cum_hazard, hazard_var, cum_hazard + 1.96 * sqrt(hazard_var) AS hazard_upper,
         cum_hazard - 1.96 * sqrt(hazard_var) AS hazard_lower,
         cum_hazard * exp(1.96 * hr) AS hazard_log_upper, cum_hazard * exp(-1.96 * hr) AS hazard_log_lower,
         exp(-cum_hazard) AS hazard_survival, survival_std, gw
  FROM km3
)"""


_KM_COLS = """row_num, aging_days, n_at_risk, n_events, n_censored, survival, survival_var, survival_se,
  linear_margin, linear_upper, linear_lower, loglog, loglog_se, loglog_plus, loglog_minus, loglog_upper,
  loglog_lower, loglog_margin, cum_hazard, hazard_var, hazard_upper, hazard_lower, hazard_log_upper,
  hazard_log_lower, hazard_survival"""

_DAILY = "WITH" + PANEL_CTES + _daily_ctes()

DAILY_OBSERVATIONS_SQL = _DAILY + """
SELECT row_num, age AS aging_days, n_events, n_censored, population FROM obs_pop"""
DAILY_RISK_TABLE_SQL = _DAILY + """
SELECT row_num, age AS aging_days, n_at_risk, n_events, n_censored FROM risk"""
KM_SURVIVAL_SQL = _DAILY + """
SELECT row_num, aging_days, n_at_risk, n_events, n_censored, survival FROM report"""
KM_GREENWOOD_VARIANCE_SQL = _DAILY + """
SELECT row_num, aging_days, survival, survival_var, survival_se FROM report"""
KM_LINEAR_CI_SQL = _DAILY + """
SELECT row_num, aging_days, survival, linear_margin, linear_upper, linear_lower FROM report"""
KM_LOGLOG_CI_SQL = _DAILY + """
SELECT row_num, aging_days, loglog, loglog_se, loglog_plus, loglog_minus, loglog_upper, loglog_lower,
       loglog_margin FROM report"""
NA_CUMULATIVE_HAZARD_SQL = _DAILY + """
SELECT row_num, aging_days, n_at_risk, n_events, n_censored, cum_hazard FROM report"""
NA_VARIANCE_SQL = _DAILY + "\nSELECT row_num, aging_days, cum_hazard, hazard_var FROM report"
NA_LINEAR_CI_SQL = _DAILY + "\nSELECT row_num, aging_days, hazard_upper, hazard_lower FROM report"
NA_LOG_CI_SQL = _DAILY + "\nSELECT row_num, aging_days, hazard_log_upper, hazard_log_lower FROM report"
NA_SURVIVAL_SQL = _DAILY + "\nSELECT row_num, aging_days, hazard_survival FROM report"
KM_REPORT_SQL = _DAILY + f"\nSELECT {_KM_COLS} FROM report ORDER BY row_num"

KM_REPORT_STANDARD_SQL = _DAILY + """,
std AS (
  SELECT *, survival_std * survival_std * gw AS v, sqrt(survival_std * survival_std * gw) AS se,
         CASE WHEN survival_std > 0 AND survival_std < 1 THEN ln(-ln(survival_std)) END AS ll,
         CASE WHEN survival_std > 0 AND survival_std < 1
              THEN sqrt(survival_std * survival_std * gw) / (survival_std * ln(survival_std)) END AS llse
  FROM report
)
SELECT row_num, aging_days, n_at_risk, n_events, n_censored, survival_std AS survival, v AS survival_var,
       se AS survival_se, 1.96 * se AS linear_margin, least(1.0, survival_std + 1.96 * se) AS linear_upper,
       greatest(0.0, survival_std - 1.96 * se) AS linear_lower, ll AS loglog, llse AS loglog_se,
       ll + 1.96 * llse AS loglog_plus, ll - 1.96 * llse AS loglog_minus,
       exp(-exp(ll + 1.96 * llse)) AS loglog_upper, exp(-exp(ll - 1.96 * llse)) AS loglog_lower,
       (exp(-exp(ll + 1.96 * llse)) - exp(-exp(ll - 1.96 * llse))) / 2 AS loglog_margin,
       cum_hazard, hazard_var, hazard_upper, hazard_lower, hazard_log_upper, hazard_log_lower, hazard_survival
FROM std ORDER BY row_num"""

KM_REPORT_BUSINESS_DAYS_SQL = ("WITH" + PANEL_CTES + _daily_ctes(age="business_days", last="business_last_age")
                               + "\nSELECT " + _KM_COLS.replace("aging_days", "business_days")
                               + " FROM report ORDER BY row_num")

KM_REPORT_BY_CATEGORY_SQL = ("WITH" + PANEL_CTES + _daily_ctes(group=_CATEGORY_KEY.replace('{c}', 'category'))
                             + "\nSELECT g AS category_key, " + _KM_COLS + " FROM report ORDER BY g, row_num")

KM_REPORT_BY_SUB_CATEGORY_SQL = ("WITH" + PANEL_CTES + _daily_ctes(group=_CATEGORY_KEY.replace('{c}', 'sub_category'))
                                 + "\nSELECT g AS sub_category_key, " + _KM_COLS + " FROM report ORDER BY g, row_num")

KM_REPORT_BY_RETURN_MONTH_SQL = ("WITH" + PANEL_CTES + _daily_ctes(group="date_trunc('month', return_date)::DATE")
                                 + "\nSELECT g AS return_month, " + _KM_COLS + " FROM report ORDER BY g, row_num")

_BY_CATEGORY = "WITH" + PANEL_CTES + _daily_ctes(group=_CATEGORY_KEY.replace('{c}', 'category'))

MEDIAN_TIME_TO_SALE_SQL = _BY_CATEGORY + """
SELECT g AS category_key, CAST(max(CASE WHEN row_num = 1 THEN n_at_risk END) AS BIGINT) AS n_subjects,
       CAST(sum(n_events) AS BIGINT) AS n_events,
       CAST(min(CASE WHEN survival <= 0.5 THEN aging_days END) AS INTEGER) AS median_days
FROM report GROUP BY g"""

SURVIVAL_AT_HORIZONS_SQL = _BY_CATEGORY + """
SELECT k.g AS category_key, h.horizon_days, r.survival, r.cum_hazard
FROM (SELECT DISTINCT g FROM report) k
CROSS JOIN (SELECT CAST(unnest([30, 60, 90, 120]) AS INTEGER) AS horizon_days) h
LEFT JOIN report r ON r.g IS NOT DISTINCT FROM k.g AND r.aging_days = h.horizon_days"""

RESTRICTED_MEAN_SHELF_TIME_SQL = _BY_CATEGORY + """,
grid AS (SELECT k.g, t.age FROM (SELECT DISTINCT g FROM report) k
         CROSS JOIN (SELECT unnest(range(0, 120)) AS age) t),
stepped AS (
  SELECT grid.g, grid.age,
         coalesce((SELECT r.survival FROM report r WHERE r.g IS NOT DISTINCT FROM grid.g AND r.aging_days <= grid.age
                   ORDER BY r.aging_days DESC LIMIT 1), 1.0) AS s
  FROM grid
)
SELECT g AS category_key, sum(s) AS rmst_120 FROM stepped GROUP BY g"""


def _life_sql(bins: list[tuple[int, int | None, str]], group: str | None = None, standard: bool = False) -> str:
    """Life table over ``bins`` from the panel, optionally per ``group``."""
    g = group or "NULL"
    part = "PARTITION BY g" if group else ""
    label = "CASE " + " ".join(
        f"WHEN {{a}} >= {lo} THEN '{name}'" if hi is None else f"WHEN {{a}} BETWEEN {lo} AND {hi} THEN '{name}'"
        for lo, hi, name in bins) + " END"
    lower = "CASE " + " ".join(
        f"WHEN {{a}} >= {lo} THEN {lo}" if hi is None else f"WHEN {{a}} BETWEEN {lo} AND {hi} THEN {lo}"
        for lo, hi, name in bins) + " END"
    if standard:
        q = f"greatest(0.0, {_div0('n_events', 'n_at_risk - n_censored / 2.0')})"
        p = f"1.0 - {_div0('n_events', 'n_at_risk - n_censored / 2.0')}"
        term = _div0("q_event", "p_survive * n_effective")
        ll = "CASE WHEN survival > 0 AND survival < 1 THEN ln(-ln(survival)) END"
        llse = "CASE WHEN survival > 0 AND survival < 1 THEN survival_se / (survival * ln(survival)) END"
    else:
        q = ("CASE WHEN 2 * n_at_risk - n_censored = 0 THEN 0.0 ELSE "
             "((4000000 * n_events + (2 * n_at_risk - n_censored)) // (2 * (2 * n_at_risk - n_censored)))::DOUBLE"
             " / 1e6 END")
        p = "1.0 - q_event"
        term = f"round(({_div0('q_event', 'n_effective * (n_effective - q_event)')})::DECIMAL(38, 20), 12)::DOUBLE"
        ll = "CASE WHEN survival > 0 THEN ln(-ln(survival) + 1e-13) END"
        llse = f"CASE WHEN survival > 0 THEN {_div0('survival_se', 'ln(survival)')} END"
    return "WITH" + PANEL_CTES + f""",
subj AS (SELECT *, {g} AS g FROM durations),
pop AS (SELECT g, count(DISTINCT product_id) AS population FROM subj GROUP BY g),
exits AS (
  SELECT g, {label.format(a='last_age')} AS interval_label,
         count(DISTINCT CASE WHEN status = 'sold' THEN product_id END) AS d,
         count(DISTINCT CASE WHEN status = 'inshelf' THEN product_id END) AS c
  FROM subj WHERE status IN ('sold', 'inshelf') GROUP BY ALL
),
axis AS (
  SELECT DISTINCT d.g, {label.format(a='p.aging_days')} AS interval_label, {lower.format(a='p.aging_days')} AS lo
  FROM panel p JOIN subj d USING (product_id)
),
obs AS (
  SELECT a.g, row_number() OVER ({part.replace('g', 'a.g')} ORDER BY a.lo ASC NULLS LAST) AS row_num, a.interval_label,
         CAST(coalesce(e.d, 0) AS BIGINT) AS n_events, CAST(coalesce(e.c, 0) AS BIGINT) AS n_censored,
         CAST(p.population AS BIGINT) AS population
  FROM axis a
  LEFT JOIN exits e ON a.g IS NOT DISTINCT FROM e.g AND a.interval_label = e.interval_label
  JOIN pop p ON a.g IS NOT DISTINCT FROM p.g
),
risk AS (
  SELECT *, CAST(population - coalesce(sum(n_events + n_censored) OVER (
      {part} ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n_at_risk
  FROM obs
),
rates0 AS (SELECT *, greatest(0.0, n_at_risk - n_censored / 2.0) AS n_effective, {q} AS q_event FROM risk),
rates AS (SELECT *, {p} AS p_survive FROM rates0),
surv AS (
  SELECT *, product(p_survive) OVER ({part} ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival,
         sum({term}) OVER ({part} ORDER BY row_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS acc
  FROM rates
),
var AS (SELECT *, survival * survival * acc AS survival_var, sqrt(survival * survival * acc) AS survival_se FROM surv),
ll AS (SELECT *, {ll} AS ll, {llse} AS llse FROM var),
report AS (
  SELECT g, row_num, interval_label, n_at_risk, n_events, n_censored, n_effective, q_event, p_survive,
         survival, survival_var, survival_se, 1.96 * survival_se AS linear_margin,
         least(1.0, survival + 1.96 * survival_se) AS linear_upper,
         greatest(0.0, survival - 1.96 * survival_se) AS linear_lower,
         (exp(-exp(ll + 1.96 * llse)) - exp(-exp(ll - 1.96 * llse))) / 2 AS loglog_margin,
         exp(-exp(ll + 1.96 * llse)) AS loglog_upper, exp(-exp(ll - 1.96 * llse)) AS loglog_lower,
         exits_lo.lo AS interval_lo, population
  FROM ll LEFT JOIN (SELECT DISTINCT g AS g2, interval_label AS l2, lo FROM axis) exits_lo
    ON ll.g IS NOT DISTINCT FROM exits_lo.g2 AND ll.interval_label IS NOT DISTINCT FROM exits_lo.l2
)"""


_COMPAT_BINS = [
    (0, 14, "0-14"), (15, 29, "15-29"), (30, 44, "30-44"), (45, 59, "45-59"), (60, 74, "60-74"),
    (75, 89, "75-89"), (90, 104, "90-105"), (105, 119, "105-119"), (120, 1000, "120-1000"),
]
_STANDARD_BINS = [
    (0, 14, "0-14"), (15, 29, "15-29"), (30, 44, "30-44"), (45, 59, "45-59"), (60, 74, "60-74"),
    (75, 89, "75-89"), (90, 104, "90-104"), (105, 119, "105-119"), (120, None, "120+"),
]
_LIFE_COLS = """row_num, interval_label, n_at_risk, n_events, n_censored, n_effective, q_event, p_survive,
  survival, survival_var, survival_se, linear_margin, linear_upper, linear_lower, loglog_margin, loglog_upper,
  loglog_lower"""

_LIFE = _life_sql(_COMPAT_BINS)

INTERVAL_EXIT_COUNTS_SQL = _LIFE + """
SELECT interval_label, CAST(""" + "CASE " + " ".join(
    f"WHEN interval_label = '{n}' THEN {lo}" for lo, hi, n in _COMPAT_BINS) + """ END AS INTEGER) AS interval_lo,
       CAST(d AS BIGINT) AS n_events, CAST(c AS BIGINT) AS n_censored FROM exits"""
INTERVAL_OBSERVATIONS_SQL = _LIFE + """
SELECT row_num, interval_label, CAST(interval_lo AS INTEGER) AS interval_lo, n_events, n_censored, population
FROM report"""
LIFE_TABLE_SQL = _LIFE + "\nSELECT row_num, interval_label, n_at_risk, n_events, n_censored FROM report"
LIFE_TABLE_RATES_SQL = _LIFE + """
SELECT row_num, interval_label, n_at_risk, n_events, n_censored, n_effective, q_event, p_survive FROM report"""
LIFE_TABLE_SURVIVAL_SQL = _LIFE + """
SELECT row_num, interval_label, n_at_risk, n_events, n_censored, survival FROM report"""
LIFE_TABLE_LINEAR_CI_SQL = _LIFE + """
SELECT row_num, interval_label, survival, survival_var, survival_se, linear_margin, linear_upper, linear_lower
FROM report"""
LIFE_TABLE_LOGLOG_CI_SQL = _LIFE + """
SELECT row_num, interval_label, loglog_margin, loglog_upper, loglog_lower FROM report"""
LIFE_TABLE_REPORT_SQL = _LIFE + f"\nSELECT {_LIFE_COLS} FROM report ORDER BY row_num"
LIFE_TABLE_REPORT_STANDARD_SQL = (_life_sql(_STANDARD_BINS, standard=True)
                                  + f"\nSELECT {_LIFE_COLS} FROM report ORDER BY row_num")
LIFE_TABLE_BY_STATE_SQL = (_life_sql(_COMPAT_BINS, group=_STATE_KEY.replace('{c}', 'state'))
                           + f"\nSELECT g AS state_key, {_LIFE_COLS} FROM report ORDER BY g, row_num")
LIFE_TABLE_BY_CATEGORY_SQL = (_life_sql(_COMPAT_BINS, group=_CATEGORY_KEY.replace('{c}', 'category'))
                              + f"\nSELECT g AS category_key, {_LIFE_COLS} FROM report ORDER BY g, row_num")

RETURNS_BY_STATE_MONTH_SQL = "WITH" + TYPED_CTES + f"""
SELECT {_STATE_KEY.replace('{c}', 'state')} AS state_key, date_trunc('month', return_date)::DATE AS return_month,
       CAST(count(DISTINCT return_id) AS BIGINT) AS n_returns,
       CAST(count(DISTINCT product_id) AS BIGINT) AS n_products
FROM typed_returns WHERE return_date IS NOT NULL GROUP BY ALL"""

LATE_RETURNS_BY_LAG_SQL = "WITH" + TYPED_CTES + """
SELECT CAST(date_diff('day', return_date, (ingested_at AT TIME ZONE 'UTC')::DATE) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS n_returns
FROM typed_returns WHERE return_date IS NOT NULL GROUP BY ALL"""

OPEN_SHELF_AGING_SQL = "WITH" + TYPED_CTES + f""",
items AS (
  SELECT r.return_id, r.product_id, r.return_date FROM typed_returns r
  WHERE r.return_date <= DATE '2024-09-30'
    AND EXISTS (SELECT 1 FROM typed_statuses s WHERE s.return_id = r.return_id)
    AND NOT EXISTS (SELECT 1 FROM typed_statuses s WHERE s.return_id = r.return_id
                    AND (s.status IS NULL OR s.status <> 'Open'))
),
keys AS (
  SELECT product_id, CASE WHEN count(DISTINCT coalesce({_CATEGORY_KEY.replace('{c}', 'category')}, '<null>')) = 1
                          THEN any_value({_CATEGORY_KEY.replace('{c}', 'category')}) END AS category_key
  FROM typed_products GROUP BY product_id
)
SELECT k.category_key,
       CASE WHEN date_diff('day', i.return_date, DATE '2024-09-30') <= 30 THEN '0-30'
            WHEN date_diff('day', i.return_date, DATE '2024-09-30') <= 60 THEN '31-60'
            WHEN date_diff('day', i.return_date, DATE '2024-09-30') <= 90 THEN '61-90'
            WHEN date_diff('day', i.return_date, DATE '2024-09-30') <= 180 THEN '91-180'
            ELSE '181+' END AS age_bucket,
       CAST(count(*) AS BIGINT) AS n_items, min(i.return_date) AS oldest_return_date
FROM items i LEFT JOIN keys k ON i.product_id = k.product_id GROUP BY ALL"""

OVERDUE_SHELF_ITEMS_SQL = KM_REPORT_BY_SUB_CATEGORY_SQL.split("\nSELECT g AS")[0] + f""",
items AS (
  SELECT r.*, date_diff('day', r.return_date, DATE '2024-09-30') AS age_days FROM typed_returns r
  WHERE r.return_date <= DATE '2024-09-30'
    AND (SELECT count(*) = count(*) FILTER (WHERE s.status = 'Open') AND count(*) > 0
         FROM typed_statuses s WHERE s.return_id = r.return_id)
),
keys AS (
  SELECT product_id, CASE WHEN count(DISTINCT coalesce({_CATEGORY_KEY.replace('{c}', 'sub_category')}, '<null>')) = 1
                          THEN any_value({_CATEGORY_KEY.replace('{c}', 'sub_category')}) END AS sub_category_key
  FROM typed_products GROUP BY product_id
),
medians AS (SELECT g, min(aging_days) AS median_days FROM report WHERE survival <= 0.5 GROUP BY g)
SELECT i.return_id, i.product_id, i.state, k.sub_category_key, i.return_date, CAST(i.age_days AS INTEGER) AS age_days,
       CAST(m.median_days AS INTEGER) AS median_days, arg_max(r.survival, r.aging_days) AS share_unsold
FROM items i LEFT JOIN keys k ON i.product_id = k.product_id
JOIN medians m ON m.g IS NOT DISTINCT FROM k.sub_category_key AND i.age_days > m.median_days
JOIN report r ON r.g IS NOT DISTINCT FROM k.sub_category_key AND r.aging_days <= i.age_days
GROUP BY ALL"""

SALES_FORECAST_BACKTEST_SQL = "WITH" + PANEL_CTES + f""",
cut_offs AS (
  SELECT last_day(CAST(m AS DATE)) AS cut_off
  FROM (SELECT unnest(generate_series(DATE '2023-12-01', DATE '2024-09-01', INTERVAL 1 MONTH)) AS m)
),
stood AS (
  SELECT c.cut_off, {_CATEGORY_KEY.replace('{c}', 'category')} AS g, w.status = 'sold' AND w.end_date <= c.cut_off AS sold,
         date_diff('day', w.return_date, CASE WHEN w.status = 'sold' AND w.end_date <= c.cut_off THEN w.end_date ELSE c.cut_off END) AS age,
         coalesce(w.status = 'sold' AND w.completion_date <= c.cut_off + 30, FALSE) AS soon
  FROM windowed w JOIN cut_offs c ON w.return_date <= c.cut_off
  WHERE w.status IN ('sold', 'inshelf') AND w.return_date <= w.end_date
),
hazards AS (
  SELECT a.cut_off, a.g, a.age, 1 - a.d / (SELECT count(*) FROM stood s
         WHERE s.cut_off = a.cut_off AND s.g IS NOT DISTINCT FROM a.g AND s.age >= a.age)::DOUBLE AS stays
  FROM (SELECT cut_off, g, age, count(*) AS d FROM stood WHERE sold GROUP BY ALL) a
),
shelf AS (SELECT cut_off, g, age, count(*) AS n FROM stood WHERE NOT sold GROUP BY ALL),
expected AS (
  SELECT cut_off, g, sum(n * (1 - p)) AS sales FROM (
    SELECT s.cut_off, s.g, s.age, s.n, coalesce(product(h.stays), 1) AS p
    FROM shelf s LEFT JOIN hazards h ON h.cut_off = s.cut_off AND h.g IS NOT DISTINCT FROM s.g AND h.age > s.age AND h.age <= s.age + 30
    GROUP BY ALL)
  GROUP BY ALL
)
SELECT t.cut_off, t.g AS category_key, count(*) FILTER (WHERE NOT t.sold) AS n_on_shelf,
       coalesce(any_value(e.sales), 0.0) AS expected_sales,
       CASE WHEN t.cut_off < DATE '2024-09-30' THEN count(*) FILTER (WHERE NOT t.sold AND t.soon) END AS actual_sales
FROM stood t LEFT JOIN expected e ON e.cut_off = t.cut_off AND e.g IS NOT DISTINCT FROM t.g
GROUP BY t.cut_off, t.g"""

SURVIVAL_REPORT_REVISIONS_SQL = "WITH" + PANEL_CTES + """,
grid AS (
  SELECT last_day(CAST(m AS DATE)) AS cut_off, CAST(h AS INTEGER) AS horizon_days
  FROM (SELECT unnest(generate_series(DATE '2023-12-01', DATE '2024-09-01', INTERVAL 1 MONTH)) AS m), (SELECT unnest([30, 60, 90, 120]) AS h)
),
recorded AS (
  SELECT w.*, (r.ingested_at AT TIME ZONE 'UTC')::DATE AS arrived, (s.updated_at AT TIME ZONE 'UTC')::DATE AS stated
  FROM windowed w JOIN typed_returns r USING (return_id) LEFT JOIN typed_statuses s USING (return_id)
  WHERE w.status IN ('sold', 'inshelf') AND w.return_date <= w.end_date
),
curves AS (
  SELECT c.cut_off, k.curve, w.return_date, w.end_date,
         w.status = 'sold' AND w.end_date <= c.cut_off AND (k.curve = 'revised' OR w.stated <= c.cut_off) AS sold
  FROM recorded w JOIN (SELECT DISTINCT cut_off FROM grid) c ON w.return_date <= c.cut_off
  JOIN (VALUES ('revised'), ('published')) k(curve) ON k.curve = 'revised' OR w.arrived <= c.cut_off
),
aged AS (SELECT cut_off, curve, sold, date_diff('day', return_date, CASE WHEN sold THEN end_date ELSE cut_off END) AS age FROM curves),
factors AS (
  SELECT a.cut_off, a.curve, a.age, 1 - a.d / (SELECT count(*) FROM aged b
         WHERE b.cut_off = a.cut_off AND b.curve = a.curve AND b.age >= a.age)::DOUBLE AS stays
  FROM (SELECT cut_off, curve, age, count(*) AS d FROM aged WHERE sold GROUP BY ALL) a
),
points AS (
  SELECT g.cut_off, g.horizon_days, k.curve,
         (SELECT count(*) FROM aged a WHERE a.cut_off = g.cut_off AND a.curve = k.curve) AS n,
         CASE WHEN EXISTS (SELECT 1 FROM aged a WHERE a.cut_off = g.cut_off AND a.curve = k.curve AND a.age >= g.horizon_days)
              THEN coalesce((SELECT product(stays) FROM factors f
                             WHERE f.cut_off = g.cut_off AND f.curve = k.curve AND f.age <= g.horizon_days), 1.0) END AS s
  FROM grid g CROSS JOIN (VALUES ('revised'), ('published')) k(curve)
)
SELECT p.cut_off, p.horizon_days, p.n AS n_published, r.n AS n_revised, p.s AS survival_published, r.s AS survival_revised
FROM points p JOIN points r USING (cut_off, horizon_days) WHERE p.curve = 'published' AND r.curve = 'revised'"""

DAILY_SHELF_CENSUS_SQL = "WITH" + PANEL_CTES + """
SELECT cal_day, CAST(count(*) AS BIGINT) AS n_on_shelf,
       CAST(count(*) FILTER (WHERE status = 'sold' AND completion_date = cal_day) AS BIGINT) AS n_sold_today
FROM panel GROUP BY cal_day"""

INITIAL_AND_EXIT_TOTALS_SQL = "WITH" + PANEL_CTES + """
SELECT count(*) AS n_subjects, count(*) FILTER (WHERE status = 'sold') AS n_sold,
       count(*) FILTER (WHERE status = 'inshelf') AS n_inshelf
FROM durations"""


# ---------------------------------------------------------------- status snapshot and feed

_STATUS_CTES = TYPED_CTES + f""",
typed_feed AS (
  SELECT DISTINCT return_id, status, {_PARSE.format(c='completion_date')} AS completion_date, updated_at, update_id
  FROM status_updates
  WHERE NOT {_INVALID.format(c='completion_date')}
),
candidates AS (
  SELECT return_id, status, completion_date, updated_at, NULL::BIGINT AS update_id,
         'snapshot' AS source, 0 AS source_rank
  FROM typed_statuses
  UNION ALL
  SELECT return_id, status, completion_date, updated_at, update_id, 'feed' AS source, 1 AS source_rank
  FROM typed_feed
)"""


def _current_status(where: str = "TRUE") -> str:
    return "WITH" + _STATUS_CTES + f""",
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY return_id
    ORDER BY updated_at DESC, source_rank DESC, update_id DESC NULLS LAST, status DESC NULLS LAST,
             completion_date DESC NULLS LAST) AS pick
  FROM candidates WHERE {where}
)
SELECT return_id, status, completion_date, updated_at, source FROM ranked WHERE pick = 1"""


STATUS_SNAPSHOT_MERGE_SQL = _current_status()
STATUS_AS_OF_TIME_SQL = _current_status("updated_at <= TIMESTAMPTZ '2024-11-30 23:59:59.999999+00'")


RETURN_STATUS_HISTORY_SQL = "WITH" + _STATUS_CTES + """,
picked AS (
  SELECT * FROM candidates QUALIFY 1 = row_number() OVER (
    PARTITION BY return_id, updated_at
    ORDER BY source_rank DESC, update_id DESC NULLS LAST, status DESC NULLS LAST, completion_date DESC NULLS LAST)
),
begun AS (
  SELECT * FROM picked
  WINDOW w AS (PARTITION BY return_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
       OR completion_date IS DISTINCT FROM lag(completion_date) OVER w
)
SELECT return_id, status, completion_date, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM begun WINDOW w AS (PARTITION BY return_id ORDER BY updated_at)"""


REFURBISHMENT_AND_SHELF_TIMES_SQL = "WITH" + TYPED_CTES + f""",
history AS ({RETURN_STATUS_HISTORY_SQL}),
opened AS (
  SELECT return_id, valid_from, (valid_from AT TIME ZONE 'UTC')::DATE AS shelf_day FROM history h
  WHERE status = 'Open' AND NOT EXISTS (SELECT 1 FROM history e WHERE e.return_id = h.return_id AND e.valid_from < h.valid_from)
),
items AS (
  SELECT r.return_date, o.shelf_day,
         (SELECT min((c.valid_from AT TIME ZONE 'UTC')::DATE) FROM history c
          WHERE c.return_id = o.return_id AND c.status = 'Closed' AND c.valid_from > o.valid_from) AS sale_day
  FROM typed_returns r JOIN opened o USING (return_id)
  WHERE o.shelf_day BETWEEN DATE '2024-09-20' AND DATE '2024-12-31' AND r.return_date <= o.shelf_day
),
stages AS (
  SELECT 'refurbishment' AS stage, shelf_day - return_date AS days, TRUE AS done FROM items
  UNION ALL
  SELECT 'shelf', CASE WHEN sale_day <= DATE '2024-12-31' THEN sale_day ELSE DATE '2024-12-31' END - shelf_day,
         coalesce(sale_day <= DATE '2024-12-31', FALSE) FROM items
),
steps AS (
  SELECT stage, days, count(*) FILTER (WHERE done) AS d,
         (SELECT count(*) FROM stages o WHERE o.stage = s.stage AND o.days >= s.days) AS n
  FROM stages s GROUP BY stage, days
)
SELECT stage, CAST(days AS INTEGER) AS duration_days, n AS n_at_risk, d AS n_events,
       (SELECT product(1 - e.d / e.n::DOUBLE) FROM steps e WHERE e.stage = t.stage AND e.days <= t.days) AS share_waiting
FROM steps t"""


# ---------------------------------------------------------------- data quality

REPEAT_RETURN_PRODUCTS_SQL = "WITH" + TYPED_CTES + """
SELECT product_id, count(DISTINCT return_id) AS n_returns, min(return_date) AS first_return_date,
       max(return_date) AS last_return_date,
       product_id IN (SELECT product_id FROM typed_products WHERE product_id IS NOT NULL) AS known_product
FROM typed_returns
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(DISTINCT return_id) >= 2"""

STATUS_CONFLICTS_SQL = "WITH" + TYPED_CTES + """
SELECT return_id, count(*) AS n_versions,
       coalesce(array_agg(DISTINCT status ORDER BY status) FILTER (WHERE status IS NOT NULL), []) AS statuses
FROM (SELECT DISTINCT * FROM typed_statuses)
GROUP BY return_id
HAVING count(*) >= 2"""


# ---------------------------------------------------------------- streams (final results)

STATUS_FEED_STREAM_UPSERT_SQL = f"""WITH
feed AS (
  SELECT DISTINCT update_id, return_id, status, {_PARSE.format(c='completion_date')} AS completion_date, updated_at
  FROM status_updates
  WHERE NOT {_INVALID.format(c='completion_date')}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY updated_at DESC, update_id DESC) AS pick FROM feed
)
SELECT return_id, update_id, status, completion_date, updated_at FROM ranked WHERE pick = 1"""

DAILY_SALES_FROM_FEED_STREAM_SQL = f"""
SELECT {_PARSE.format(c='completion_date')} AS sale_day, count(DISTINCT update_id) AS n_sale_messages,
       count(DISTINCT return_id) AS n_returns
FROM status_updates
WHERE status = 'Closed' AND {_PARSE.format(c='completion_date')} IS NOT NULL
GROUP BY 1"""

RETURNS_ARRIVAL_STREAM_COUNTS_SQL = "WITH" + TYPED_CTES + """,
arrivals AS (
  SELECT date_trunc('hour', ingested_at) AS arrival_hour, count(*) AS n_rows FROM product_returns GROUP BY 1
),
first_seen AS (
  SELECT date_trunc('hour', min(ingested_at)) AS arrival_hour FROM typed_returns GROUP BY return_id
),
new_returns AS (SELECT arrival_hour, count(*) AS n_new_returns FROM first_seen GROUP BY 1),
late AS (
  SELECT date_trunc('hour', ingested_at) AS arrival_hour, count(*) AS n_late
  FROM product_returns
  WHERE return_id IS NOT NULL AND NOT """ + _INVALID.format(c='return_date') + """
    AND """ + _PARSE.format(c='return_date') + """ < (ingested_at AT TIME ZONE 'UTC')::DATE - INTERVAL 7 DAY
  GROUP BY 1
)
SELECT a.arrival_hour, a.n_rows, coalesce(n.n_new_returns, 0) AS n_new_returns, coalesce(l.n_late, 0) AS n_late
FROM arrivals a
LEFT JOIN new_returns n ON a.arrival_hour = n.arrival_hour
LEFT JOIN late l ON a.arrival_hour = l.arrival_hour"""


# ---------------------------------------------------------------- reference and calendar checks

ORPHAN_REFERENCES_SQL = "WITH" + TYPED_CTES + """
SELECT 'return_unknown_product' AS check_name, count(*) AS n_rows FROM typed_returns r
WHERE r.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM typed_products p WHERE p.product_id = r.product_id)
UNION ALL
SELECT 'return_null_product', count(*) FROM typed_returns WHERE product_id IS NULL
UNION ALL
SELECT 'return_without_status', count(*) FROM typed_returns r
WHERE NOT EXISTS (SELECT 1 FROM typed_statuses s WHERE s.return_id = r.return_id)
UNION ALL
SELECT 'status_unknown_return', count(*) FROM typed_statuses s
WHERE NOT EXISTS (SELECT 1 FROM typed_returns r WHERE r.return_id = s.return_id)
UNION ALL
SELECT 'update_unknown_return', count(DISTINCT update_id) FROM status_updates u
WHERE NOT EXISTS (SELECT 1 FROM typed_returns r WHERE r.return_id = u.return_id)"""

CALENDAR_CHECK_SQL = """
SELECT min(cal_day) AS first_day, max(cal_day) AS last_day, count(*) AS n_days,
       coalesce(datediff('day', min(cal_day), max(cal_day)) + 1, 0) - count(DISTINCT cal_day) AS n_missing_days,
       count(*) - count(DISTINCT cal_day) AS n_repeated_days,
       count(*) FILTER (WHERE is_holiday = 1) AS n_holidays,
       count(*) FILTER (WHERE is_weekend = 1) AS n_weekend_days,
       count(*) FILTER (WHERE is_holiday = 1 AND is_weekend = 1) AS n_both,
       count(*) FILTER (WHERE is_holiday = 0 AND is_weekend = 0) AS n_working_days
FROM calendar_days"""


# ---------------------------------------------------------------- dirty-row counts

DATA_QUALITY_SUMMARY_SQL = f"""WITH
kept_r AS (
  SELECT return_id, {_PARSE.format(c='return_date')} AS return_date, product_id, state, abbreviation, ingested_at
  FROM product_returns WHERE return_id IS NOT NULL AND NOT {_INVALID.format(c='return_date')}
),
kept_s AS (
  SELECT return_id, status, {_PARSE.format(c='completion_date')} AS completion_date, updated_at
  FROM return_statuses WHERE return_id IS NOT NULL AND NOT {_INVALID.format(c='completion_date')}
),
starts AS (SELECT return_id, min(return_date) AS start_date FROM kept_r GROUP BY return_id)
SELECT 'product_returns' AS table_name, 'rejected' AS issue, count(*) AS n_rows
FROM product_returns WHERE return_id IS NULL OR {_INVALID.format(c='return_date')}
UNION ALL
SELECT 'product_returns', 'exact_repeat',
       (SELECT count(*) FROM kept_r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept_r))
UNION ALL
SELECT 'product_returns', 'null_product', count(*) FROM kept_r WHERE product_id IS NULL
UNION ALL
SELECT 'product_returns', 'late_arrival', count(*) FROM kept_r
WHERE datediff('day', return_date, (ingested_at AT TIME ZONE 'UTC')::DATE) > 7
UNION ALL
SELECT 'return_statuses', 'rejected', count(*)
FROM return_statuses WHERE return_id IS NULL OR {_INVALID.format(c='completion_date')}
UNION ALL
SELECT 'return_statuses', 'exact_repeat',
       (SELECT count(*) FROM kept_s) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept_s))
UNION ALL
SELECT 'return_statuses', 'status_not_open_closed', count(*) FROM kept_s
WHERE status IS NULL OR status NOT IN ('Open', 'Closed')
UNION ALL
SELECT 'return_statuses', 'closed_without_date', count(*) FROM kept_s
WHERE status = 'Closed' AND completion_date IS NULL
UNION ALL
SELECT 'return_statuses', 'open_with_date', count(*) FROM kept_s
WHERE status = 'Open' AND completion_date IS NOT NULL
UNION ALL
SELECT 'return_statuses', 'ends_before_start', count(*) FROM kept_s s JOIN starts t USING (return_id)
WHERE s.completion_date < t.start_date
UNION ALL
SELECT 'products', 'exact_repeat',
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL
SELECT 'products', 'conflicting_versions', count(*) FROM (
  SELECT product_id FROM (SELECT DISTINCT * FROM products) GROUP BY product_id HAVING count(*) >= 2)
UNION ALL
SELECT 'products', 'null_category', count(*) FROM products WHERE category IS NULL"""


# ---------------------------------------------------------------- ingest counts

INGEST_SOURCE_TABLES_SQL = f"""WITH
kept_r AS (
  SELECT return_id, {_PARSE.format(c='return_date')} AS return_date, product_id, state, abbreviation, ingested_at
  FROM product_returns WHERE return_id IS NOT NULL AND NOT {_INVALID.format(c='return_date')}
),
kept_s AS (
  SELECT return_id, status, {_PARSE.format(c='completion_date')} AS completion_date, updated_at
  FROM return_statuses WHERE return_id IS NOT NULL AND NOT {_INVALID.format(c='completion_date')}
),
counts AS (
  SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read, 0 AS rows_rejected,
         (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS rows_repeated
  UNION ALL
  SELECT 'product_returns', (SELECT count(*) FROM product_returns),
         (SELECT count(*) FROM product_returns) - (SELECT count(*) FROM kept_r),
         (SELECT count(*) FROM kept_r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept_r))
  UNION ALL
  SELECT 'return_statuses', (SELECT count(*) FROM return_statuses),
         (SELECT count(*) FROM return_statuses) - (SELECT count(*) FROM kept_s),
         (SELECT count(*) FROM kept_s) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept_s))
  UNION ALL
  SELECT 'calendar_days', (SELECT count(*) FROM calendar_days), 0, 0
)
SELECT table_name, rows_read, rows_rejected, rows_repeated, rows_read - rows_rejected - rows_repeated AS rows_written
FROM counts"""
