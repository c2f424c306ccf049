"""The two reports of the analysis, and the subject table they start from.

``km_report``: one row per age with Kaplan-Meier survival, Greenwood variance,
linear and log-log limits, and the Nelson-Aalen cumulative hazard with its
variance and limits.

``life_table_report``: one row per fifteen-day age bin with the actuarial
(Cutler-Ederer) life table, its variance and limits.

Both accept ``by``: grouping columns of the subject table. Each group gets its
own population, axis and row numbers, exactly as if run on its subjects alone.

Plan shape: the subject table is the only subject-level data. It is reduced to
an exit profile by one map-side combined aggregation; every later step
(axis, counts, windows) runs on the profile, whose size does not grow with
the number of subjects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.operators import estimators as est
from shelflife.operators.risk import (
    BINS_COMPAT, BINS_STANDARD, daily_observations, exit_profile, interval_observations, risk_table,
)
from shelflife.operators.spells import AS_OF, prepare_spells, subject_ages
from shelflife.sources.tables import RawTables, screen_returns, screen_statuses

KM_COLUMNS = [
    "row_num", "aging_days", "n_at_risk", "n_events", "n_censored", "survival", "survival_var",
    "survival_se", "linear_margin", "linear_upper", "linear_lower", "loglog", "loglog_se",
    "loglog_plus", "loglog_minus", "loglog_upper", "loglog_lower", "loglog_margin", "cum_hazard",
    "hazard_var", "hazard_upper", "hazard_lower", "hazard_log_upper", "hazard_log_lower",
    "hazard_survival",
]

LIFE_COLUMNS = [
    "row_num", "interval_label", "n_at_risk", "n_events", "n_censored", "n_effective", "q_event",
    "p_survive", "survival", "survival_var", "survival_se", "linear_margin", "linear_upper",
    "linear_lower", "loglog_margin", "loglog_upper", "loglog_lower",
]


def subject_table(raw: RawTables, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Subjects of the analysis with their spells and observed ages, from the raw tables.

    Rows failing typing are left out; exact repeats do not matter here, as
    the per-key reductions see through them.
    """
    spells = prepare_spells(raw.products, screen_returns(raw.returns), screen_statuses(raw.statuses), as_of)
    return subject_ages(spells, raw.calendar)


def subjects_from_typed(products: DataFrame, returns: DataFrame, statuses: DataFrame,
                        calendar: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Subjects from tables already typed (dates as dates), e.g. built from another system.

    ``products``: product_id, category, sub_category. ``returns``: return_id,
    return_date, product_id, state. ``statuses``: return_id, status (``Open``
    or ``Closed``), completion_date, updated_at. ``calendar``: cal_day,
    is_holiday, is_weekend.
    """
    return subject_ages(prepare_spells(products, returns, statuses, as_of), calendar)


def km_curve(risk: DataFrame, by: Sequence[str] = (), z: float = est.Z95, method: str = est.COMPAT,
             age: str = "aging_days") -> DataFrame:
    """All Kaplan-Meier and Nelson-Aalen columns over a daily risk table."""
    curve = est.kaplan_meier(risk, by, method)
    curve = est.with_greenwood(curve, by)
    curve = est.with_linear_ci(curve, z)
    curve = est.with_loglog_ci(curve, z, method, age)
    curve = est.nelson_aalen(curve, by)
    curve = est.with_hazard_variance(curve, by)
    curve = est.with_hazard_linear_ci(curve, z)
    curve = est.with_hazard_log_ci(curve, z)
    return est.with_hazard_survival(curve)


def km_report_of_profile(profile: DataFrame) -> DataFrame:
    """The daily report of subjects that are already counted by ages (see `exit_profile`)."""
    return km_curve(risk_table(daily_observations(profile))).select(*KM_COLUMNS).orderBy("row_num")


def km_report_delayed_entry(subjects: DataFrame) -> DataFrame:
    """The daily report by textbook formulas with subjects at risk only from their first observed age on.

    A subject returned before the calendar begins is first seen at a later age, and cannot have been sold before.
    """
    profile = exit_profile(subjects)
    entered = profile.groupBy(F.col("first_age").alias("aging_days")).agg(F.sum("n").alias("entered"))
    so_far = Window.orderBy("row_num").rowsBetween(Window.unboundedPreceding, 0)
    gone = F.sum(F.col("n_events") + F.col("n_censored")).over(so_far) - F.col("n_events") - F.col("n_censored")
    risk = daily_observations(profile).join(entered, "aging_days", "left").select(
        "row_num", "aging_days", (F.sum(F.coalesce("entered", F.lit(0))).over(so_far) - gone).alias("n_at_risk"), "n_events", "n_censored")
    return km_curve(risk, method=est.STANDARD).select(*KM_COLUMNS).orderBy("row_num")


def daily_risk(subjects: DataFrame, by: Sequence[str] = (), age: str = "aging_days",
               first: str = "first_age", last: str = "last_age") -> DataFrame:
    profile = exit_profile(subjects, by, first, last)
    return risk_table(daily_observations(profile, by, age), by)


def km_report(subjects: DataFrame, by: Sequence[str] = (), z: float = est.Z95, method: str = est.COMPAT,
              business_days: bool = False) -> DataFrame:
    """Daily Kaplan-Meier and Nelson-Aalen report, ordered by ``by`` then ``row_num``.

    With ``business_days`` the age axis counts working days: every subject
    starts at working age 0 and ends at its working age on its last day.
    """
    if business_days:
        age, first, last = "business_days", "business_first_age", "business_last_age"
    else:
        age, first, last = "aging_days", "first_age", "last_age"
    risk = daily_risk(subjects, by, age, first, last)
    cols = [age if c == "aging_days" else c for c in KM_COLUMNS]
    return km_curve(risk, by, z, method, age).select(*by, *cols).orderBy(*by, "row_num")


def life_table_curve(risk: DataFrame, by: Sequence[str] = (), z: float = est.Z95,
                     method: str = est.COMPAT) -> DataFrame:
    curve = est.with_actuarial_rates(risk, method)
    curve = est.actuarial_survival(curve, by)
    curve = est.with_actuarial_variance(curve, by, method)
    curve = est.with_linear_ci(curve, z)
    return est.with_actuarial_loglog_ci(curve, z, method)


def interval_risk(subjects: DataFrame, bins=BINS_COMPAT, by: Sequence[str] = ()) -> DataFrame:
    profile = exit_profile(subjects, by)
    return risk_table(interval_observations(profile, bins, by), by)


def life_table_report(subjects: DataFrame, by: Sequence[str] = (), z: float = est.Z95,
                      method: str = est.COMPAT, bins=None) -> DataFrame:
    """Actuarial life table over age bins, ordered by ``by`` then ``row_num``."""
    if bins is None:
        bins = BINS_COMPAT if method == est.COMPAT else BINS_STANDARD
    risk = interval_risk(subjects, bins, by)
    return life_table_curve(risk, by, z, method).select(*by, *LIFE_COLUMNS).orderBy(*by, "row_num")
