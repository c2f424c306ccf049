"""Jobs over a folder of source tables: each takes ``(spark, source_dir)`` and
returns a DataFrame.

``source_dir`` holds one parquet folder or file per raw table (products,
product_returns, return_statuses, status_updates, calendar_days). Jobs are
lazy unless they have outputs to write (reports to CSV, quarantine tables),
which go to a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.columns import category_key, month_start, state_key, utc_date
from shelflife.operators import bands
from shelflife.operators import bootstrap as boot
from shelflife.operators import catalogue
from shelflife.operators import classifier
from shelflife.operators import comparison as cmp
from shelflife.operators import estimators as est
from shelflife.operators import forecast
from shelflife.operators import matching
from shelflife.operators import models
from shelflife.operators import quality as qa
from shelflife.operators import recurrence
from shelflife.operators import revisions
from shelflife.operators import risk
from shelflife.operators import spells as sp
from shelflife.operators import stage_times
from shelflife.operators import summaries as sm
from shelflife.operators import transitions
from shelflife.plans import reports as rp
from shelflife.session import run_dir, table_dir, versions
from shelflife.sources import tables as tb
from shelflife.sources.export import read_raw_csv, read_report, write_report


# The first and last day of the status change feed.
FEED_START = dt.date(2024, 9, 20)
FEED_END = dt.date(2024, 12, 31)


def _raw(spark: SparkSession, source_dir: str) -> tb.RawTables:
    return tb.RawTables.load(spark, source_dir)


def _subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.subject_table(_raw(spark, source_dir))


def _spells(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return sp.prepare_spells(raw.products, tb.screen_returns(raw.returns), tb.screen_statuses(raw.statuses))


# ---------------------------------------------------------------- typed loads

def typed_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return tb.typed_returns(tb.read_raw(spark, source_dir, tb.RETURNS))


def typed_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return tb.typed_statuses(tb.read_raw(spark, source_dir, tb.STATUSES))


def typed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return tb.typed_products(tb.read_raw(spark, source_dir, tb.PRODUCTS))


def product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per catalogue product, with conflicting versions settled and missing categories filled."""
    return catalogue.settle_products(typed_products(spark, source_dir))


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return tb.rejected_rows(tb.read_raw(spark, source_dir, tb.RETURNS), tb.read_raw(spark, source_dir, tb.STATUSES))


# ---------------------------------------------------------------- spells

def returned_products(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return sp.join_returns(
        tb.typed_products(raw.products), tb.typed_returns(raw.returns), tb.typed_statuses(raw.statuses))


def single_return_products(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return sp.build_subjects(raw.products, tb.screen_returns(raw.returns), tb.screen_statuses(raw.statuses))


def status_recode(spark: SparkSession, source_dir: str) -> DataFrame:
    return sp.recode_status(single_return_products(spark, source_dir))


def observation_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return _spells(spark, source_dir).select(
        "product_id", "return_id", "return_date", "completion_date", "end_date", "status")


def calendar_expand(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return sp.expand_days(_spells(spark, source_dir), raw.calendar).select(
        "product_id", "cal_day", "return_date", "end_date", "is_holiday", "is_weekend")


def aging_days(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return sp.with_age(sp.expand_days(_spells(spark, source_dir), raw.calendar)).select(
        "product_id", "cal_day", "return_date", "aging_days")


def business_day_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return sp.with_business_age(sp.expand_days(_spells(spark, source_dir), raw.calendar)).select(
        "product_id", "cal_day", "aging_days_exclude_holidays")


def daily_aging_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return sp.daily_panel(_spells(spark, source_dir), raw.calendar)


# ---------------------------------------------------------------- durations and risk sets

def subject_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _subjects(spark, source_dir).select("product_id", "status", "first_age", "last_age")


def event_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.event_durations(_subjects(spark, source_dir))


def censored_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.censored_durations(_subjects(spark, source_dir))


def initial_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return _subjects(spark, source_dir).agg(F.count(F.lit(1)).alias("n_subjects"))


def event_counts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.count_exits(risk.event_durations(_subjects(spark, source_dir)), "n_events")


def censored_counts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.count_exits(risk.censored_durations(_subjects(spark, source_dir)), "n_censored")


def daily_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.daily_observations(risk.exit_profile(_subjects(spark, source_dir)))


def _daily_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.daily_risk(_subjects(spark, source_dir))


def daily_risk_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _daily_risk(spark, source_dir)


# ---------------------------------------------------------------- Kaplan-Meier and Nelson-Aalen steps

def km_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return est.kaplan_meier(_daily_risk(spark, source_dir))


def _km_full(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.km_curve(_daily_risk(spark, source_dir))


def km_greenwood_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _km_full(spark, source_dir).select("row_num", "aging_days", "survival", "survival_var", "survival_se")


def km_linear_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    return _km_full(spark, source_dir).select(
        "row_num", "aging_days", "survival", "linear_margin", "linear_upper", "linear_lower")


def km_loglog_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    return _km_full(spark, source_dir).select(
        "row_num", "aging_days", "loglog", "loglog_se", "loglog_plus", "loglog_minus",
        "loglog_upper", "loglog_lower", "loglog_margin")


def na_cumulative_hazard(spark: SparkSession, source_dir: str) -> DataFrame:
    return est.nelson_aalen(_daily_risk(spark, source_dir))


def na_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _km_full(spark, source_dir).select("row_num", "aging_days", "cum_hazard", "hazard_var")


def na_linear_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    return _km_full(spark, source_dir).select("row_num", "aging_days", "hazard_upper", "hazard_lower")


def na_log_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    return _km_full(spark, source_dir).select("row_num", "aging_days", "hazard_log_upper", "hazard_log_lower")


def na_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return _km_full(spark, source_dir).select("row_num", "aging_days", "hazard_survival")


# ---------------------------------------------------------------- life table steps

def interval_exit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.interval_exit_counts(risk.exit_profile(_subjects(spark, source_dir)))


def interval_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.interval_observations(risk.exit_profile(_subjects(spark, source_dir)))


def life_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.interval_risk(_subjects(spark, source_dir)).select(
        "row_num", "interval_label", "n_at_risk", "n_events", "n_censored")


def _life_full(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.life_table_curve(rp.interval_risk(_subjects(spark, source_dir)))


def life_table_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _life_full(spark, source_dir).select(
        "row_num", "interval_label", "n_at_risk", "n_events", "n_censored", "n_effective", "q_event", "p_survive")


def life_table_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return _life_full(spark, source_dir).select(
        "row_num", "interval_label", "n_at_risk", "n_events", "n_censored", "survival")


def life_table_linear_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    return _life_full(spark, source_dir).select(
        "row_num", "interval_label", "survival", "survival_var", "survival_se",
        "linear_margin", "linear_upper", "linear_lower")


def life_table_loglog_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    return _life_full(spark, source_dir).select(
        "row_num", "interval_label", "loglog_margin", "loglog_upper", "loglog_lower")


# ---------------------------------------------------------------- reports

def _report_job(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    """Run a report end to end: quarantine the rows failing typing, build the
    report, write it as one ordered CSV file; return the written report."""
    raw = _raw(spark, source_dir)
    out = run_dir(spark, name)
    tb.rejected_rows(raw.returns, raw.statuses).write.parquet(f"{out}/quarantine")
    report = build(rp.subject_table(raw))
    write_report(report, f"{out}/report", "row_num")
    return read_report(spark, f"{out}/report", report.schema)


def km_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report_job(spark, source_dir, "km_report", rp.km_report)


def life_table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report_job(spark, source_dir, "life_table_report", rp.life_table_report)


def km_report_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.km_report(_subjects(spark, source_dir), method=est.STANDARD)


def life_table_report_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.life_table_report(_subjects(spark, source_dir), method=est.STANDARD)


def km_report_business_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.km_report(_subjects(spark, source_dir), business_days=True)


def km_report_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    subjects = _subjects(spark, source_dir).withColumn("category_key", category_key("category"))
    return rp.km_report(subjects, by=["category_key"])


def km_report_by_sub_category(spark: SparkSession, source_dir: str) -> DataFrame:
    subjects = _subjects(spark, source_dir).withColumn("sub_category_key", category_key("sub_category"))
    return rp.km_report(subjects, by=["sub_category_key"])


def life_table_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    subjects = _subjects(spark, source_dir).withColumn("state_key", state_key("state"))
    return rp.life_table_report(subjects, by=["state_key"])


def life_table_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    subjects = _subjects(spark, source_dir).withColumn("category_key", category_key("category"))
    return rp.life_table_report(subjects, by=["category_key"])


def km_report_by_return_month(spark: SparkSession, source_dir: str) -> DataFrame:
    subjects = _subjects(spark, source_dir).withColumn("return_month", month_start("return_date"))
    return rp.km_report(subjects, by=["return_month"])


def km_report_delayed_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The textbook daily report with items at risk only from the day they were first observed."""
    return rp.km_report_delayed_entry(_subjects(spark, source_dir))


def km_simultaneous_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 95% band that holds the whole time-to-sale curve at once."""
    return bands.simultaneous_band(km_report_standard(spark, source_dir))


def mean_cumulative_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected further returns of a product by the time since its first one."""
    return recurrence.mean_cumulative_returns(typed_returns(spark, source_dir))


# ---------------------------------------------------------------- curve summaries

def median_time_to_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.median_time(km_report_by_category(spark, source_dir), ["category_key"])


def survival_at_horizons(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.survival_at(km_report_by_category(spark, source_dir), ["category_key"], (30, 60, 90, 120))


def restricted_mean_shelf_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.restricted_mean(km_report_by_category(spark, source_dir), ["category_key"], 120)


def _category_outcomes(spark: SparkSession, source_dir: str, keep_null_key: bool) -> DataFrame:
    """Subjects that are sold (event) or on the shelf (censored), with their category key."""
    subjects = (_subjects(spark, source_dir)
                .filter(F.col("status").isin(sp.SOLD, sp.INSHELF))
                .select(category_key("category").alias("category_key"), "last_age",
                        (F.col("status") == sp.SOLD).alias("is_event")))
    return subjects if keep_null_key else subjects.filter(F.col("category_key").isNotNull())


def log_rank_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-rank test of equal time-to-sale curves across categories (null is a group)."""
    return cmp.log_rank_test(_category_outcomes(spark, source_dir, keep_null_key=True), "category_key")


def cox_hazard_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cox model of the sale rate per category against the first category (null keys left out)."""
    return models.cox_hazard_ratios(_category_outcomes(spark, source_dir, keep_null_key=False), "category_key")


def weibull_aft_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weibull AFT fit of days to sale (last age + 1) with category effects (null keys left out)."""
    return models.weibull_aft(_category_outcomes(spark, source_dir, keep_null_key=False), "category_key")


def bootstrap_survival_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bootstrap bands of survival at 30, 60, 90 and 120 days per category (null is a group)."""
    return boot.survival_bands(_category_outcomes(spark, source_dir, keep_null_key=True), "category_key")


def sale_within_30_days_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the 30-day sale model on 80% of the labelled items; metrics on both parts."""
    return classifier.sale_within_days_report(_subjects(spark, source_dir), days=30)


# ---------------------------------------------------------------- descriptive counts

def returns_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.returns_by_state_month(typed_returns(spark, source_dir))


def late_returns_by_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.late_returns_by_lag(typed_returns(spark, source_dir))


def approx_distinct_products_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.approx_distinct_products_by_state(typed_returns(spark, source_dir))


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.approx_duration_quantiles(_subjects(spark, source_dir))


def open_shelf_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return sm.open_shelf_aging(
        raw.products, tb.typed_returns(raw.returns), tb.screen_statuses(raw.statuses))


def overdue_shelf_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open items on the shelf for longer than the median time to sale of their sub-category."""
    raw = _raw(spark, source_dir)
    keys = sm.agreed_keys(raw.products, "sub_category", "sub_category_key")
    items = sm.open_items(tb.typed_returns(raw.returns), tb.screen_statuses(raw.statuses)).join(keys, "product_id", "left")
    return sm.overdue_items(items, km_report_by_sub_category(spark, source_dir), "sub_category_key")


def sales_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales expected and made within 30 days after each month end, per category.

    Sales are complete up to the cut-off of the analysis.
    """
    spells = _spells(spark, source_dir).withColumn("category_key", category_key("category"))
    return forecast.backtest_sales(spells, "category_key", forecast.month_ends(dt.date(2023, 12, 31), sp.AS_OF), known_until=sp.AS_OF)


def survival_report_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time-to-sale curve as recorded at each past month end beside the one that today's records give for that day."""
    raw = _raw(spark, source_dir)
    returned = tb.screen_returns(raw.returns).groupBy("return_id").agg(utc_date(F.min("ingested_at")).alias("return_recorded"))
    stated = tb.screen_statuses(raw.statuses).groupBy("return_id").agg(utc_date(F.min("updated_at")).alias("status_recorded"))
    spells = _spells(spark, source_dir).join(returned, "return_id").join(stated, "return_id", "left")
    return revisions.compare_revisions(spells, forecast.month_ends(dt.date(2023, 12, 31), sp.AS_OF), (30, 60, 90, 120))


def daily_shelf_census(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return sm.daily_shelf_census(rp.subject_table(raw), raw.calendar)


def csv_result_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily report as one ordered CSV file and return the file read back."""
    report = rp.km_report(_subjects(spark, source_dir))
    path = f"{run_dir(spark, 'csv_result_export')}/report"
    write_report(report, path, "row_num")
    return read_report(spark, path, report.schema)


# ---------------------------------------------------------------- status snapshot and feed

def _typed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return tb.screen_status_updates(tb.read_raw(spark, source_dir, tb.STATUS_UPDATES))


# ---------------------------------------------------------------- data quality

def lost_return_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue product that each return with an unknown code most likely means."""
    return matching.match_lost_returns(typed_returns(spark, source_dir), typed_products(spark, source_dir))


def repeat_return_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.repeat_return_products(typed_returns(spark, source_dir), typed_products(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.orphan_references(
        typed_returns(spark, source_dir), typed_statuses(spark, source_dir), typed_products(spark, source_dir),
        tb.read_raw(spark, source_dir, tb.STATUS_UPDATES))


def status_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.status_conflicts(typed_statuses(spark, source_dir))


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return qa.data_quality_summary(raw.products, raw.returns, raw.statuses)


def calendar_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.calendar_check(tb.read_raw(spark, source_dir, tb.CALENDAR))


def subject_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return qa.subject_exclusions(raw.products, raw.returns, raw.statuses, raw.calendar)


# ---------------------------------------------------------------- stored tables

def _next_version(spark: SparkSession, source_dir: str, job: str, target_dir: str | None) -> str:
    out = target_dir or table_dir(spark, job, source_dir)
    return f"{out}/version={max(versions(spark, out), default=-1) + 1}"


def returned_products_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Products with their returns and statuses from raw CSV files, one folder or file per table.

    All four files are loaded with declared types; rows that fail typing are quarantined with
    the reason.
    """
    raw = tb.RawTables(**{part: read_raw_csv(spark, f"{csv_dir}/{table}.csv", table) for part, table in (
        ("products", tb.PRODUCTS), ("returns", tb.RETURNS), ("statuses", tb.STATUSES), ("calendar", tb.CALENDAR))})
    out = run_dir(spark, "csv_load")
    tb.rejected_rows(raw.returns, raw.statuses).write.parquet(f"{out}/quarantine")
    raw.calendar.write.parquet(f"{out}/{tb.CALENDAR}")
    return sp.join_returns(tb.typed_products(raw.products), tb.typed_returns(raw.returns), tb.typed_statuses(raw.statuses))
