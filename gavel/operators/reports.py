"""Dashboard numbers: distributions, trends, outcome counts and shares, delay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import days_between
from gavel.operators.hearings import filter_recent


def delay_by_case_type(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    """(case_type_id, delay_days) per dated hearing of a known case; not aggregated."""
    facts = cases.select("case_id", "filing_date", "case_type_id")
    rows = hearings.where(F.col("scheduled_date").isNotNull()).select("case_id", "scheduled_date")
    joined = rows.join(facts, "case_id", "inner")
    return joined.select("case_type_id", days_between("scheduled_date", "filing_date").alias("delay_days"))


def court_distribution(hearings: DataFrame) -> DataFrame:
    """Hearing rows per court_id, all dates, ids outside the court register included."""
    return hearings.groupBy("court_id").agg(F.count(F.lit(1)).alias("case_count"))


def judge_workload_trend(hearings: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows per (date, judge) over the recent window, ordered by date; gaps are not filled."""
    recent = filter_recent(hearings, as_of, days)
    counts = recent.groupBy("scheduled_date", "judge_id").agg(F.count(F.lit(1)).alias("case_count"))
    return counts.orderBy("scheduled_date", "judge_id")


def outcome_counts(hearings: DataFrame) -> DataFrame:
    """Rows per exact non-NULL outcome text."""
    return (hearings.where(F.col("outcome").isNotNull())
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("count")))


def outcome_shares(hearings: DataFrame) -> DataFrame:
    """Outcome counts with each one's fraction of all recorded outcomes.

    The total is a scalar subquery over the counts, so no task ever holds all groups.
    """
    counts = outcome_counts(hearings)
    total = counts.agg(F.sum("count")).scalar()
    return counts.select("outcome", "count", (F.col("count") / total).alias("share"))


def hearing_gaps(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    """How many days pass between consecutive hearing dates of a case: (case_type_id, gap_days, gap_count).

    Several hearings or planning runs of one date count once, so a case holds at most one row per
    date when its dates are put in order. Cases that are not on record are left out.
    """
    dates = (hearings.where(F.col("scheduled_date").isNotNull() & F.col("created_at").isNotNull())
             .select("case_id", "scheduled_date").distinct())
    previous = F.lag("scheduled_date").over(Window.partitionBy("case_id").orderBy("scheduled_date"))
    gaps = dates.select("case_id", days_between("scheduled_date", previous).alias("gap_days")).where("gap_days IS NOT NULL")
    per_case = gaps.groupBy("case_id", "gap_days").agg(F.count(F.lit(1)).alias("gaps"))
    types = cases.select("case_id", "case_type_id").distinct()
    return per_case.join(types, "case_id").groupBy("case_type_id", "gap_days").agg(F.sum("gaps").alias("gap_count"))


def lawyer_caseload(case_lawyers: DataFrame, as_of) -> DataFrame:
    """Cases that each lawyer is on record for in each month: (lawyer_id, month, case_count).

    A lawyer acts from start_date through end_date, or until ``as_of`` if that is earlier or no end
    is known. A case counts once in every month with at least one such day.
    """
    last = F.least(F.coalesce("end_date", F.lit(as_of)), F.lit(as_of))
    acting = case_lawyers.where(F.col("case_id").isNotNull() & (F.col("start_date") <= last))
    months = F.sequence(F.trunc("start_date", "month"), last, F.expr("INTERVAL 1 MONTH"))
    return (acting.select("lawyer_id", "case_id", F.explode(months).alias("month"))
            .groupBy("lawyer_id", "month").agg(F.count_distinct("case_id").alias("case_count")))


def _delay_histogram(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    """(case_type_id, delay_days, rows): delays are whole days, so the histogram is far smaller than
    the hearing history and every later step works on it instead of on the rows."""
    delays = delay_by_case_type(hearings, cases).where(F.col("delay_days").isNotNull())
    return delays.groupBy("case_type_id", "delay_days").agg(F.count(F.lit(1)).alias("rows"))


def delay_box_stats(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    """Per case type: n, exact quartiles (linear interpolation, type 7), whiskers at the furthest
    delays within 1.5 IQR of the box, and the number of delays outside the fences."""
    hist = _delay_histogram(hearings, cases)
    q = F.percentile(F.col("delay_days"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("rows"))
    stats = hist.groupBy("case_type_id").agg(F.sum("rows").alias("n"), q.alias("_q")).select(
        "case_type_id", "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fenced = stats.select(F.col("case_type_id").alias("_type"), "n", "q1", "median", "q3",
                          (F.col("q1") - F.lit(1.5) * iqr).alias("_lo"), (F.col("q3") + F.lit(1.5) * iqr).alias("_hi"))
    joined = hist.join(fenced, hist["case_type_id"].eqNullSafe(fenced["_type"]))
    d = F.col("delay_days")
    inside = (d >= F.col("_lo")) & (d <= F.col("_hi"))
    return joined.groupBy("case_type_id", "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, d)).alias("whisker_low"),
        F.max(F.when(inside, d)).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("rows"))), F.lit(0)).cast("long").alias("outlier_count"),
    ).select("case_type_id", F.col("n").cast("long").alias("n"), "q1", "median", "q3",
             "whisker_low", "whisker_high", "outlier_count")


def delay_quantiles_approx(hearings: DataFrame, cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per case type: exact n and approximate quartiles (Greenwald-Khanna sketches merged across
    tasks; rank error at most n / accuracy). Returned values are delays that occur."""
    delays = delay_by_case_type(hearings, cases).where(F.col("delay_days").isNotNull())
    q = F.percentile_approx("delay_days", [0.25, 0.5, 0.75], accuracy)
    return delays.groupBy("case_type_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "case_type_id", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


# SQL statements (DuckDB dialect, tables as views) of the results, for cross-checking.
DELAY_BY_CASE_TYPE_SQL = """
SELECT c.case_type_id, CAST(h.scheduled_date - c.filing_date AS INTEGER) AS delay_days
FROM hearing_log h JOIN case_register c ON h.case_id = c.case_id WHERE h.scheduled_date IS NOT NULL
"""

COURT_DISTRIBUTION_SQL = "SELECT court_id, count(*) AS case_count FROM hearing_log GROUP BY court_id"

JUDGE_WORKLOAD_TREND_SQL = """
SELECT scheduled_date, judge_id, count(*) AS case_count FROM hearing_log
WHERE scheduled_date >= (SELECT max(scheduled_date) FROM hearing_log) - 30
GROUP BY scheduled_date, judge_id
"""

HEARING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT case_id, scheduled_date FROM hearing_log
           WHERE scheduled_date IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT case_id, CAST(scheduled_date - lag(scheduled_date) OVER (PARTITION BY case_id ORDER BY scheduled_date) AS INTEGER)
        AS gap_days FROM d)
SELECT c.case_type_id, g.gap_days, count(*) AS gap_count
FROM g JOIN (SELECT DISTINCT case_id, case_type_id FROM case_register) c ON c.case_id = g.case_id
WHERE g.gap_days IS NOT NULL GROUP BY c.case_type_id, g.gap_days
"""

LAWYER_CASELOAD_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '1990-01-01', (SELECT max(start_date) FROM case_lawyers), INTERVAL 1 MONTH))
                       AS DATE) AS month)
SELECT l.lawyer_id, m.month, count(DISTINCT l.case_id) AS case_count
FROM case_lawyers l JOIN m ON l.start_date < m.month + INTERVAL 1 MONTH
  AND coalesce(l.end_date, DATE '9999-01-01') >= greatest(m.month, l.start_date)
WHERE l.case_id IS NOT NULL GROUP BY l.lawyer_id, m.month
"""

OUTCOME_COUNTS_SQL = "SELECT outcome, count(*) AS count FROM hearing_log WHERE outcome IS NOT NULL GROUP BY outcome"

OUTCOME_SHARES_SQL = f"SELECT outcome, count, count / sum(count) OVER () AS share FROM ({OUTCOME_COUNTS_SQL})"

DELAY_BOX_STATS_SQL = f"""
WITH d AS (SELECT * FROM ({DELAY_BY_CASE_TYPE_SQL}) WHERE delay_days IS NOT NULL),
q AS (SELECT case_type_id, count(*) AS n, quantile_cont(delay_days, 0.25) AS q1,
             quantile_cont(delay_days, 0.5) AS median, quantile_cont(delay_days, 0.75) AS q3
      FROM d GROUP BY case_type_id)
SELECT q.case_type_id, q.n, q.q1, q.median, q.q3,
  min(d.delay_days) FILTER (WHERE d.delay_days >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(d.delay_days) FILTER (WHERE d.delay_days <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE d.delay_days < q.q1 - 1.5 * (q.q3 - q.q1) OR d.delay_days > q.q3 + 1.5 * (q.q3 - q.q1))
    AS outlier_count
FROM q JOIN d ON q.case_type_id IS NOT DISTINCT FROM d.case_type_id
GROUP BY q.case_type_id, q.n, q.q1, q.median, q.q3
"""
