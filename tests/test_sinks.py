"""Writers: reruns change nothing, day overwrites are exact, keys are gapless, messages round-trip."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gavel.operators import intake
from gavel.plans import jobs
from gavel.sinks import store
from gavel.sources import tables as T

from .compare import spark_rows
from .conftest import data_dir


def _folder(name):
    return tempfile.mkdtemp(prefix=f"gavel-{name}-")


def test_history_and_log_appends_are_idempotent(spark):
    root = data_dir("odd")
    rows = T.hearing_log(spark, root)
    triples = rows.select("case_id", "scheduled_date", "created_at").distinct().count()
    out = jobs.append_schedule_history(spark, root, _folder("history"))
    assert out.count() == triples
    folder = _folder("log")
    jobs.append_schedule_log(spark, root, folder)
    log = jobs.append_schedule_log(spark, root, folder).collect()
    ids = sorted(r.schedule_id for r in log)
    assert len(log) == triples and ids == list(range(1, triples + 1))


def test_kpi_mart_keeps_one_row_per_date(spark):
    root = data_dir("sf0.001")
    path = _folder("marts") + "/kpis"
    first = jobs.mart_kpis(spark, root, path)
    dates = first.count()
    assert dates == first.select("date").distinct().count()
    assert dict(first.dtypes)["fairness_index"] == "float"


def test_cluster_by_date_files_are_contiguous_and_sorted(spark):
    root = data_dir("sf0.001")
    path = _folder("clustered")
    out = jobs.cluster_by_date(spark, root, target=path)
    assert spark_rows(out) == spark_rows(T.hearing_log(spark, root))
    spans = []
    for f in sorted(glob.glob(f"{path}/*.parquet")):
        values = pq.read_table(f, columns=["scheduled_date"]).column(0).to_pylist()
        dated = [v for v in values if v is not None]
        assert values == [None] * (len(values) - len(dated)) + sorted(dated)
        if dated:
            spans.append((min(dated), max(dated)))
    spans.sort()
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi <= lo


def test_case_tables_rerun_adds_nothing(spark):
    root = data_dir("sf0.001")
    folder = _folder("cases")
    jobs.write_case_tables(spark, root, folder)
    out = jobs.write_case_tables(spark, root, folder).collect()
    keys = sorted(r.case_key for r in out)
    assert keys == list(range(1, len(out) + 1))
    assert len(out) == jobs.landed(spark, root).count()


def test_surrogate_keys_laws(spark):
    root = data_dir("odd")
    keys = jobs.surrogate_keys(spark, root, start=100).collect()
    landed = jobs.landed(spark, root).collect()
    case_keys = {(r.ingest_date, r.case_id): r.case_key for r in keys}
    assert sorted(case_keys.values()) == list(range(101, 101 + len(landed)))
    party_keys = sorted(r.party_key for r in keys if r.party_key is not None)
    n_parties = sum(len(r.parties or []) for r in landed)
    assert party_keys == list(range(101, 101 + n_parties))
    assert all((r.party_position is None) == (r.party_key is None) for r in keys)


def test_document_store_rerun_adds_nothing(spark):
    root = data_dir("sf0.001")
    folder = _folder("docs")
    jobs.write_case_documents(spark, root, folder)
    out = jobs.write_case_documents(spark, root, folder)
    assert out.count() == intake.explode_documents(jobs.landed(spark, root)).count()


def test_kpi_mart_rerun_replaces_dates(spark):
    root = data_dir("sf0.001")
    path = _folder("kpi-mart") + "/kpis"
    kpi_rows = jobs.daily_kpis(spark, root)
    store.mart_kpis(kpi_rows, path)
    first = spark_rows(store.read_kpi_mart(spark, path))
    store.mart_kpis(kpi_rows.limit(5), path)
    store.mart_kpis(kpi_rows, path)
    assert spark_rows(store.read_kpi_mart(spark, path)) == first


def test_live_zone_rewrite_changes_nothing(spark):
    from gavel.sources import live_zone
    root = data_dir("odd")
    path = _folder("live") + "/live"
    rows = jobs.landed(spark, root)
    live_zone.land(rows, path)
    first = spark_rows(live_zone.read_live(spark, path))
    live_zone.land(rows, path)
    assert spark_rows(live_zone.read_live(spark, path)) == first == spark_rows(rows)


def test_links_and_documents_share_case_keys(spark):
    root = data_dir("odd")
    rows = jobs.landed(spark, root)
    keys = intake.surrogate_keys(rows).cache()
    try:
        case_of = {(r.ingest_date, r.case_id): r.case_key for r in keys.collect()}
        links = intake.case_party_links(keys).collect()
        assert len({r.party_key for r in links}) == len(links)
        per_case = {}
        for r in links:
            per_case[r.case_key] = per_case.get(r.case_key, 0) + 1
        for r in rows.collect():
            assert per_case.get(case_of[(r.ingest_date, r.case_id)], 0) == len(r.parties or [])
        docs = intake.documents_with_keys(rows, keys).collect()
        assert all(case_of[(d.ingest_date, d.case_id)] == d.case_key for d in docs)
        assert len(docs) == sum(len(r.documents or []) for r in rows.collect())
    finally:
        keys.unpersist()


def test_refresh_marts_rerun_gives_the_same_marts(spark):
    from gavel.plans import marts
    root = data_dir("sf0.001")
    base = _folder("refresh")
    log, register = T.hearing_log(spark, root), T.case_register(spark, root)
    day = log.agg(F.max("scheduled_date")).first()[0]
    first = spark_rows(marts.refresh_marts(log, register, day, base))
    schedules = spark_rows(spark.read.parquet(f"{base}/schedules"))
    again = spark_rows(marts.refresh_marts(log, register, day, base))
    assert first == again and len(first) == 1
    assert spark_rows(spark.read.parquet(f"{base}/schedules")) == schedules
    assert spark.read.parquet(f"{base}/cases").count() == register.count()
    assert store.read_kpi_mart(spark, f"{base}/kpis").count() == 1
