"""Daily court KPIs: workload fairness, undertrial timeliness, delay and adjournment.

Every KPI is computed for all hearing dates in one plan. Hearing rows are used as given (repeats
count each time); a date is any non-NULL ``scheduled_date``. Case attributes come from the case
register, whose ``case_id`` is unique, so joining it never multiplies hearing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import days_between, percent, two_decimals
from gavel.schemas import SCHEDULE_COLUMNS

TIMELY_DAYS = 7
ADJOURNED = "Adjourned"
# What is added up per date and judge; sums of several loads add up to those of all their hearings.
SUMS = ["case_count", "rows", "adjourned", "delay_sum", "delay_n", "timely_undertrial"]


def _dated(hearings: DataFrame) -> DataFrame:
    return hearings.where(F.col("scheduled_date").isNotNull())


def _case_facts(cases: DataFrame) -> DataFrame:
    return cases.select("case_id", "filing_date", "is_undertrial", "case_type_id")


def join_schedule_cases(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    """Hearing rows with their case's filing date, undertrial flag and type, and the delay in days.
    Hearings of unknown cases are dropped."""
    joined = hearings.select(*SCHEDULE_COLUMNS).join(_case_facts(cases), "case_id", "inner")
    return joined.select(*SCHEDULE_COLUMNS, "filing_date", "is_undertrial", "case_type_id",
                         days_between("scheduled_date", "filing_date").alias("delay_days"))


def filter_heard_within(joined: DataFrame, n: int = TIMELY_DAYS) -> DataFrame:
    """Joined rows with delay_days <= n (negative delays pass, NULL delays do not)."""
    return joined.where(F.col("delay_days") <= F.lit(int(n)))


def filter_undertrial(cases: DataFrame) -> DataFrame:
    """Cases held as undertrial: is_undertrial is true (false and NULL are dropped)."""
    return cases.where(F.col("is_undertrial"))


def judge_case_counts(hearings: DataFrame) -> DataFrame:
    """Per (date, judge): hearing rows with a non-NULL case_id. A NULL judge is its own group."""
    return _dated(hearings).groupBy("scheduled_date", "judge_id").agg(F.count("case_id").alias("case_count"))


def _moments(counts: DataFrame, extra=()) -> DataFrame:
    return counts.groupBy("scheduled_date").agg(
        F.count(F.lit(1)).alias("judge_groups"),
        F.avg("case_count").alias("mean_workload"),
        F.stddev_samp("case_count").alias("sd_workload"),
        *extra,
    )


def workload_moments(hearings: DataFrame) -> DataFrame:
    """Per date: number of judge groups, mean and sample standard deviation of their counts."""
    return _moments(judge_case_counts(hearings))


def fairness_expr(mean="mean_workload", sd="sd_workload"):
    """1 - sd/mean; a NULL sd counts as 0 and an undefined ratio gives 1.0. Can be negative."""
    ratio = F.try_divide(F.coalesce(F.col(sd), F.lit(0.0)), F.col(mean))
    return F.coalesce(F.lit(1.0) - ratio, F.lit(1.0))


def fairness_index(hearings: DataFrame) -> DataFrame:
    return workload_moments(hearings).select("scheduled_date", fairness_expr().alias("fairness_index"))


def fairness_metrics(hearings: DataFrame) -> DataFrame:
    return workload_moments(hearings).select(
        "scheduled_date", fairness_expr().alias("fairness_index"), "mean_workload")


def undertrial_total(cases: DataFrame) -> DataFrame:
    """One row: the number of case rows held as undertrial (the all-time denominator)."""
    return cases.agg(F.count_if(F.col("is_undertrial")).alias("undertrial_cases"))


def partial_sums(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    """Hearing rows left-joined to their case, reduced to per (date, judge) partial sums."""
    facts = cases.select("case_id", "filing_date", "is_undertrial")
    rows = _dated(hearings).select("case_id", "judge_id", "scheduled_date", "outcome").join(facts, "case_id", "left")
    delay = days_between("scheduled_date", "filing_date")
    return rows.groupBy("scheduled_date", "judge_id").agg(
        F.count("case_id").alias("case_count"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("outcome") == F.lit(ADJOURNED)).alias("adjourned"),
        F.sum(delay).alias("delay_sum"),
        F.count(delay).alias("delay_n"),
        F.count_if(F.col("is_undertrial") & (delay <= F.lit(TIMELY_DAYS))).alias("timely_undertrial"),
    )


def kpis_of(sums: DataFrame, cases: DataFrame) -> DataFrame:
    """The KPI record of each date from its partial sums, one row per judge."""
    per_date = _moments(sums, extra=[F.sum(name).alias(name) for name in SUMS if name != "case_count"])
    total = undertrial_total(cases).scalar()
    return per_date.select(
        "scheduled_date",
        fairness_expr().alias("fairness_index"),
        percent("timely_undertrial", total).alias("undertrial_percentage"),
        F.coalesce(F.try_divide(F.col("delay_sum").cast("double"), F.col("delay_n")), F.lit(0.0)).alias("avg_delay_days"),
        percent("adjourned", "rows").alias("adjournment_rate"),
    )


def daily_kpis(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    """The four KPIs, one row per hearing date, in one plan: a two-level aggregation (date and
    judge, then date) over hearings left-joined to cases, and the undertrial total as a scalar
    subquery over the register."""
    return kpis_of(partial_sums(hearings, cases), cases)


def undertrial_percentage(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    return daily_kpis(hearings, cases).select("scheduled_date", "undertrial_percentage")


def avg_delay_days(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    return daily_kpis(hearings, cases).select("scheduled_date", "avg_delay_days")


def adjournment_rate(hearings: DataFrame) -> DataFrame:
    return _dated(hearings).groupBy("scheduled_date").agg(
        percent(F.count_if(F.col("outcome") == F.lit(ADJOURNED)), F.count(F.lit(1))).alias("adjournment_rate"))


def latest_kpis(kpis: DataFrame) -> DataFrame:
    """The KPI row with the greatest date, or no row."""
    return kpis.orderBy(F.col("scheduled_date").desc()).limit(1)


def kpi_header(kpis: DataFrame) -> DataFrame:
    """The dashboard header: the latest KPI record as display text, two decimals, with a percent
    sign on the two rates."""
    return latest_kpis(kpis).select(
        "scheduled_date",
        two_decimals("fairness_index").alias("fairness_index"),
        two_decimals("undertrial_percentage", percent_sign=True).alias("undertrial_percentage"),
        two_decimals("avg_delay_days").alias("avg_delay_days"),
        two_decimals("adjournment_rate", percent_sign=True).alias("adjournment_rate"),
    )


def kpis_for_day(kpis: DataFrame, day_frame: DataFrame) -> DataFrame:
    """KPIs of the dates in ``day_frame`` (column scheduled_date); a date without hearings gets the
    empty-input values 1.0, 0.0, 0.0, 0.0."""
    joined = day_frame.join(kpis, "scheduled_date", "left")
    return joined.select(
        "scheduled_date",
        F.coalesce("fairness_index", F.lit(1.0)).alias("fairness_index"),
        F.coalesce("undertrial_percentage", F.lit(0.0)).alias("undertrial_percentage"),
        F.coalesce("avg_delay_days", F.lit(0.0)).alias("avg_delay_days"),
        F.coalesce("adjournment_rate", F.lit(0.0)).alias("adjournment_rate"),
    )


# SQL statements (DuckDB dialect, tables as views) of the KPI results, for cross-checking.
_HEARINGS = "SELECT case_id, judge_id, court_id, scheduled_date, start_time, end_time, outcome, created_at FROM hearing_log"

JOIN_SCHEDULE_CASES_SQL = f"""
SELECT h.*, c.filing_date, c.is_undertrial, c.case_type_id,
       CAST(h.scheduled_date - c.filing_date AS INTEGER) AS delay_days
FROM ({_HEARINGS}) h JOIN case_register c ON h.case_id = c.case_id
"""

FILTER_HEARD_WITHIN_SQL = f"SELECT * FROM ({JOIN_SCHEDULE_CASES_SQL}) WHERE delay_days <= 7"

FILTER_UNDERTRIAL_SQL = "SELECT * FROM case_register WHERE is_undertrial"

JUDGE_CASE_COUNTS_SQL = """
SELECT scheduled_date, judge_id, count(case_id) AS case_count
FROM hearing_log WHERE scheduled_date IS NOT NULL GROUP BY scheduled_date, judge_id
"""

WORKLOAD_MOMENTS_SQL = f"""
SELECT scheduled_date, count(*) AS judge_groups, avg(case_count) AS mean_workload,
       stddev_samp(case_count) AS sd_workload
FROM ({JUDGE_CASE_COUNTS_SQL}) GROUP BY scheduled_date
"""

FAIRNESS_INDEX_SQL = f"""
SELECT scheduled_date, coalesce(1 - coalesce(sd_workload, 0) / nullif(mean_workload, 0), 1.0) AS fairness_index
FROM ({WORKLOAD_MOMENTS_SQL})
"""

FAIRNESS_METRICS_SQL = f"""
SELECT scheduled_date, coalesce(1 - coalesce(sd_workload, 0) / nullif(mean_workload, 0), 1.0) AS fairness_index,
       mean_workload
FROM ({WORKLOAD_MOMENTS_SQL})
"""

_DATES = "SELECT DISTINCT scheduled_date FROM hearing_log WHERE scheduled_date IS NOT NULL"

UNDERTRIAL_PERCENTAGE_SQL = f"""
WITH u AS (SELECT count(*) FILTER (WHERE is_undertrial) AS total FROM case_register),
num AS (
  SELECT h.scheduled_date, count(*) AS n
  FROM hearing_log h JOIN case_register c ON h.case_id = c.case_id
  WHERE h.scheduled_date IS NOT NULL AND c.is_undertrial AND h.scheduled_date - c.filing_date <= 7
  GROUP BY h.scheduled_date)
SELECT d.scheduled_date,
       CASE WHEN u.total = 0 THEN 0.0 ELSE 100.0 * coalesce(num.n, 0) / u.total END AS undertrial_percentage
FROM ({_DATES}) d CROSS JOIN u LEFT JOIN num ON d.scheduled_date = num.scheduled_date
"""

AVG_DELAY_DAYS_SQL = f"""
WITH m AS (
  SELECT h.scheduled_date, avg(h.scheduled_date - c.filing_date) AS a
  FROM hearing_log h JOIN case_register c ON h.case_id = c.case_id
  WHERE h.scheduled_date IS NOT NULL GROUP BY h.scheduled_date)
SELECT d.scheduled_date, coalesce(m.a, 0.0) AS avg_delay_days
FROM ({_DATES}) d LEFT JOIN m ON d.scheduled_date = m.scheduled_date
"""

ADJOURNMENT_RATE_SQL = """
SELECT scheduled_date, 100.0 * count(*) FILTER (WHERE outcome = 'Adjourned') / count(*) AS adjournment_rate
FROM hearing_log WHERE scheduled_date IS NOT NULL GROUP BY scheduled_date
"""

DAILY_KPIS_SQL = f"""
SELECT f.scheduled_date, f.fairness_index, u.undertrial_percentage, a.avg_delay_days, r.adjournment_rate
FROM ({FAIRNESS_INDEX_SQL}) f
JOIN ({UNDERTRIAL_PERCENTAGE_SQL}) u ON f.scheduled_date = u.scheduled_date
JOIN ({AVG_DELAY_DAYS_SQL}) a ON f.scheduled_date = a.scheduled_date
JOIN ({ADJOURNMENT_RATE_SQL}) r ON f.scheduled_date = r.scheduled_date
"""

LATEST_KPIS_SQL = f"SELECT * FROM ({DAILY_KPIS_SQL}) ORDER BY scheduled_date DESC LIMIT 1"

KPI_HEADER_SQL = f"""
SELECT scheduled_date, printf('%.2f', fairness_index) AS fairness_index,
       printf('%.2f', undertrial_percentage) || '%' AS undertrial_percentage,
       printf('%.2f', avg_delay_days) AS avg_delay_days, printf('%.2f', adjournment_rate) || '%' AS adjournment_rate
FROM ({LATEST_KPIS_SQL})
"""
