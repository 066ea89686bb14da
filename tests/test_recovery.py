"""Inputs laid out as folders, odd message texts, and writers that were interrupted."""

import pytest
from pyspark.sql import functions as F

from gavel.operators import integrity, intake
from gavel.plans import jobs
from gavel.sinks import cases, store
from gavel.sources import filings
from gavel.sources import tables as T

from .conftest import data_dir


def test_message_texts(spark):
    # Made-up messages, each with the reason for which it is rejected.
    texts = {
        '{"case_id":"a"}': None, ' {"case_id":"a"} \n': None, '{"case_id":"a","case_id":"b"}': None,
        '{"case_id":"a"} {"case_id":"b"}': "parse", '{"case_id":"a"} junk }': "parse", "42 garbage": "parse",
        '{"case_id":"a"},"~end~"] junk': "parse", "[1] x": "parse", "": "parse", '{"case_id":"a"}, {"case_id":"b"}': "parse", "42": "shape", "[1]": "shape",
        "null": "shape", '"text"': "shape", "{}": "no_case_id", '{"case_id":""}': "no_case_id",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "msg_seq long, text string").select(
        "msg_seq", F.timestamp_seconds(F.lit(0)).alias("ingest_ts"), F.col("text").cast("binary").alias("value"))
    found = {row.msg_seq: row.reason for row in filings.classify_messages(rows).collect()}
    assert [found[number] for number in range(len(texts))] == list(texts.values())
    last = filings.decode_messages(rows.where("msg_seq = 2")).first()
    assert last.case_id == "b"


def test_dates_and_times_of_messages(spark):
    # Made-up messages; a text without a zone is UTC whatever the zone of the session.
    texts = ['{"case_id":"a","filing_date":"2026-01-01\\n","documents":[{"uploaded_at":"2026-01-01"}]}',
             '{"case_id":"a","filing_date":"2026-01-01","documents":[{"uploaded_at":"2026-01-01T05:30:00+05:30"}]}',
             '{"case_id":"a","filing_date":"2026-1-1","documents":[{"uploaded_at":"2026-01-01T00:00:00"}]}']
    rows = spark.createDataFrame(list(enumerate(texts)), "msg_seq long, text string").select(
        "msg_seq", F.timestamp_seconds(F.lit(0)).alias("ingest_ts"), F.col("text").cast("binary").alias("value"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = filings.decode_messages(rows).select(
            "msg_seq", F.col("filing_date").isNotNull().alias("dated"), F.unix_seconds(F.col("documents")[0]["uploaded_at"]).alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    midnight = 1767225600
    assert sorted(map(tuple, found)) == [(0, False, midnight), (1, True, midnight), (2, False, midnight)]


def test_null_primary_keys_are_found(spark):
    table = spark.createDataFrame([(None, None), (None, None), (1, None)], "id int, code string")
    found = integrity.check_unique({"t": table}, [("t", ("id",), True), ("t", ("code",), False)]).collect()
    assert [(row.key_name, row.key_value, row.dup_count) for row in found] == [("id", "", 2)]


@pytest.mark.parametrize("broken", ["party_rows", "case_party_links", "case_rows"])
def test_interrupted_case_load_is_completed(spark, tmp_path, monkeypatch, broken):
    landed = jobs.landed(spark, data_dir("odd")).orderBy("ingest_date", "case_id").limit(50).cache()

    def fail(*_):
        raise RuntimeError("interrupted")

    with monkeypatch.context() as patch:
        patch.setattr(intake, broken, fail)
        with pytest.raises(RuntimeError):
            cases.write_case_tables(landed, str(tmp_path))
    for _ in range(2):
        cases.write_case_tables(landed, str(tmp_path))
    parties = landed.select(F.sum(F.coalesce(F.size("parties"), F.lit(0)))).first()[0]
    stored = [read(spark, str(tmp_path)) for read in (cases.read_cases, cases.read_parties, cases.read_case_parties)]
    assert [table.count() for table in stored] == [landed.count(), parties, parties]


def test_interrupted_mart_load_is_repeated(spark, tmp_path):
    kpis = jobs.daily_kpis(spark, data_dir("odd"))
    (tmp_path / "mart" / "version=1").mkdir(parents=True)
    store.mart_kpis(kpis, f"{tmp_path}/mart")
    assert store.read_kpi_mart(spark, f"{tmp_path}/mart").count() == kpis.count()
