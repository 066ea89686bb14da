"""Daily KPI records kept current from the stream of planned hearings.

Each micro-batch stores the sums of its own hearings per date and judge, under its batch id. The records of the
dates it has rows for are then made anew from the sums of all batches so far; other records are not touched. Sums
are whole numbers, so neither the order of hearings nor the cut into batches matters, and a batch that is
replayed after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators import kpis
from gavel.schemas import SCHEDULE
from gavel.session import fresh_folder
from gavel.sinks.store import stored
from gavel.sources import tables
from gavel.streaming.streams import BATCH, overwrite_partitions, run, source_options

MONTH = "month"
SUMS_BY_BATCH = T.StructType([
    T.StructField("scheduled_date", T.DateType()), T.StructField("judge_id", T.IntegerType()),
    *[T.StructField(name, T.LongType()) for name in kpis.SUMS],
    T.StructField(MONTH, T.IntegerType()), T.StructField(BATCH, T.LongType())])
RECORD = T.StructType([T.StructField("scheduled_date", T.DateType()), *[
    T.StructField(name, T.DoubleType()) for name in
    ("fairness_index", "undertrial_percentage", "avg_delay_days", "adjournment_rate")]])


def update_records(hearings: DataFrame, batch_id: int, cases: DataFrame, base: str) -> None:
    """Add a batch of hearings to the sums and renew the records of its dates."""
    spark = hearings.sparkSession
    day = F.col("scheduled_date")
    month = F.year(day) * 100 + F.month(day)
    own = kpis.partial_sums(hearings, cases).select("*", month.alias(MONTH), F.lit(batch_id).cast("long").alias(BATCH))
    overwrite_partitions(own, f"{base}/sums", [MONTH, BATCH])
    so_far = spark.read.schema(SUMS_BY_BATCH).parquet(f"{base}/sums").where(F.col(BATCH) <= batch_id)
    dates = so_far.where(F.col(BATCH) == batch_id).select("scheduled_date", MONTH).distinct()
    # The months are literals, so the folders of all others are skipped.
    months = [row[MONTH] for row in dates.select(MONTH).distinct().collect()]
    sums = (so_far.where(F.col(MONTH).isin(months)).join(dates.drop(MONTH), "scheduled_date", "left_semi")
            .groupBy("scheduled_date", "judge_id").agg(*[F.sum(name).alias(name) for name in kpis.SUMS]))
    overwrite_partitions(kpis.kpis_of(sums, cases), f"{base}/records", ["scheduled_date"])


def read_records(spark: SparkSession, base: str) -> DataFrame:
    """The current KPI record of every hearing date."""
    rows = stored(spark, f"{base}/records", RECORD)
    return spark.createDataFrame([], RECORD) if rows is None else rows.select(*RECORD.fieldNames())


def keep_records(spark: SparkSession, source: str, cases: DataFrame, base: str, max_files_per_trigger: int | None = None,
                 interval: str | None = None, **options):
    """Follow the hearing files in `source`; with `interval` as a service, otherwise until all are read."""
    reader = spark.readStream.schema(SCHEDULE).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handler(batch: DataFrame, batch_id: int) -> None:
        update_records(batch, batch_id, cases, base)
    return run(reader.parquet(source), handler, f"{base}/checkpoint", interval)


def stream_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_folder(spark, "kpi-records")
    source, options = source_options(spark, root, "hearing_log")
    keep_records(spark, source, tables.case_register(spark, root), base, **options)
    return read_records(spark, base)
