"""How the number of open cases develops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.hearings import SCHEDULE_SNAPSHOT_SQL


def _says(column: str, *states: str) -> Column:
    """Whether a text is one of `states`, ignoring case and outer spaces; NULL is none."""
    return F.coalesce(F.lower(F.trim(column)).isin(*states), F.lit(False))


def disposal_dates(hearings: DataFrame) -> DataFrame:
    """case_id and disposed_on, the first date whose latest planning run has the case disposed.

    The latest run of a case and date and its outcome come from one aggregate, so repeated appends are
    combined before the shuffle.
    """
    runs = (hearings.where("scheduled_date IS NOT NULL AND created_at IS NOT NULL").groupBy("case_id", "scheduled_date")
            .agg(F.max(F.struct("created_at", _says("outcome", "disposed").alias("disposed"))).alias("latest")))
    return runs.where("latest.disposed").groupBy("case_id").agg(F.min("scheduled_date").alias("disposed_on"))


def case_backlog(cases: DataFrame, hearings: DataFrame) -> DataFrame:
    """Cases filed, disposed and still pending at the end of each month, per court of the register.

    Months without either have no row. A disposal before the filing counts on the filing date. Cases without a
    filing date, and closed ones without a disposal on record, are left out, since it is unknown when they
    were pending. NULL is a court of its own.
    """
    dated = cases.where("filing_date IS NOT NULL").join(disposal_dates(hearings), "case_id", "left")
    dated = dated.where(F.col("disposed_on").isNotNull() | ~_says("status", "closed", "disposed"))
    ended = F.when(F.col("disposed_on").isNotNull(), F.greatest("disposed_on", "filing_date"))
    events = F.array(F.struct(F.col("filing_date").alias("day"), F.lit(1).alias("filed"), F.lit(0).alias("disposed")),
                     F.struct(ended.alias("day"), F.lit(0).alias("filed"), F.lit(1).alias("disposed")))
    monthly = (dated.select("court_id", F.inline(events)).where("day IS NOT NULL")
               .groupBy("court_id", F.trunc("day", "month").alias("month"))
               .agg(F.sum("filed").alias("filed"), F.sum("disposed").alias("disposed")))
    so_far = Window.partitionBy("court_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("pending", F.sum(F.col("filed") - F.col("disposed")).over(so_far))


# SQL statement (DuckDB dialect, tables as views) of the result, for cross-checking.
CASE_BACKLOG_SQL = f"""
WITH disposals AS (
  SELECT case_id, min(scheduled_date) AS disposed_on FROM ({SCHEDULE_SNAPSHOT_SQL})
  WHERE lower(trim(outcome)) = 'disposed' GROUP BY case_id),
dated AS (
  SELECT c.court_id, c.filing_date, greatest(d.disposed_on, c.filing_date) AS ended, d.disposed_on
  FROM case_register c LEFT JOIN disposals d ON d.case_id = c.case_id
  WHERE c.filing_date IS NOT NULL
    AND (d.disposed_on IS NOT NULL OR coalesce(lower(trim(c.status)), '') NOT IN ('closed', 'disposed'))),
months AS (
  SELECT court_id, date_trunc('month', filing_date)::DATE AS month FROM dated
  UNION SELECT court_id, date_trunc('month', ended)::DATE FROM dated WHERE disposed_on IS NOT NULL)
SELECT m.court_id, m.month,
  count(*) FILTER (date_trunc('month', filing_date) = m.month) AS filed,
  count(*) FILTER (disposed_on IS NOT NULL AND date_trunc('month', ended) = m.month) AS disposed,
  count(*) FILTER (date_trunc('month', filing_date) <= m.month
                   AND (disposed_on IS NULL OR date_trunc('month', ended) > m.month)) AS pending
FROM months m JOIN dated d ON d.court_id IS NOT DISTINCT FROM m.court_id GROUP BY m.court_id, m.month
"""
