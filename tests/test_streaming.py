"""Tests that streaming jobs match their batch results regardless of arrival order or restarts."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dialbook import streaming
from dialbook.sources.stored import StoredTable
from dialbook.sql import build_query
from tests.support import make_arrow_table, assert_matches_sql, settings, stop_at_commit

# Each streaming job paired with the name of its reference SQL query.
JOBS = [
    (streaming.DialerIngest, "daily_attempts"),
    (streaming.DialRateWindows, "dial_rate_windows"),
    (streaming.RedialBursts, "redial_bursts"),
    (streaming.ContactFunnel, "cohort_funnels"),
    (streaming.LongEffectiveContacts, "long_contact_phones"),
    (streaming.SalesAttribution, "credited_sales"),
    (streaming.SaleConfirmation, "confirmed_claims"),
]
parametrize_jobs = pytest.mark.parametrize(
    "kind, result", JOBS, ids=[job[1] for job in JOBS]
)


class StreamingHarness:
    """Writes slices of randomly ordered source rows to files and runs a new job instance on them."""

    def __init__(self, spark, kind, folder, work_dir):
        self.spark = spark
        self.kind = kind
        self.folder = folder
        self.work = work_dir

    def land(self, start_fraction, end_fraction, only=None):
        for name in [only] if only else self.kind.streams:
            table = pq.read_table(f"{self.folder}/{name}.parquet")
            num_rows = len(table)
            if num_rows:
                table = table.take(random.Random(8).sample(range(num_rows), num_rows))
            (self.work / name).mkdir(exist_ok=True)
            batch = table[int(start_fraction * num_rows) : int(end_fraction * num_rows)]
            pq.write_table(batch, self.work / "uploading")
            (self.work / "uploading").rename(
                self.work / name / f"{start_fraction}-{end_fraction}.parquet"
            )

    def catch_up(self):
        job = self.kind(self.spark, self.work / "output", self.folder)
        input_streams = [
            streaming.arriving_files(
                self.spark, self.work / name, name, files_per_batch=1
            )
            for name in job.streams
        ]
        job.start(*input_streams).awaitTermination()
        return job.result()


@parametrize_jobs
def test_stream_handles_late_data_duplicates_and_mid_batch_failure(
    spark, messy_folder, tmp_path, kind, result
):
    harness = StreamingHarness(spark, kind, messy_folder, tmp_path)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        harness.land(0, 0.5)
        harness.catch_up()

        # Fail after the micro-batch's first table commit, before Spark marks the batch complete.
        harness.land(0.4, 0.99)
        with stop_at_commit(1, after=True), pytest.raises(StreamingQueryException):
            harness.catch_up()

        harness.land(0.99, 1)
        harness.land(1, 1)
        assert_matches_sql(harness.catch_up(), build_query(result), messy_folder)


@parametrize_jobs
def test_stream_handles_empty_first_file(spark, data_root, tmp_path, kind, result):
    folder = str(data_root / "sf0.001")
    harness = StreamingHarness(spark, kind, folder, tmp_path)
    harness.land(0, 0)
    harness.catch_up()
    harness.land(0, 1)
    assert_matches_sql(harness.catch_up(), build_query(result), folder)


@pytest.mark.parametrize(
    "kind, result",
    [JOBS[2], JOBS[4], JOBS[5]],
    ids=["redial_bursts", "long_contact_phones", "credited_sales"],
)
def test_compacting_appended_changes_preserves_result(
    spark, messy_folder, tmp_path, monkeypatch, kind, result
):
    monkeypatch.setattr("dialbook.sources.stored.MAX_FOLDERS_PER_PART", 1)
    harness = StreamingHarness(spark, kind, messy_folder, tmp_path)
    for start_fraction, end_fraction in ((0, 0.4), (0.4, 0.7), (0.7, 1)):
        harness.land(start_fraction, end_fraction)
    assert_matches_sql(harness.catch_up(), build_query(result), messy_folder)


@pytest.mark.parametrize("kind", [kind for kind, _ in JOBS[2:6]])
def test_single_row_batch_reads_and_writes_only_affected_data(
    spark, data_root, tmp_path, monkeypatch, kind
):
    folder = str(data_root / "sf0.01")
    harness = StreamingHarness(spark, kind, folder, tmp_path)
    harness.land(0, 1)
    harness.catch_up()
    existing_files = set(tmp_path.glob("output/**/*.parquet"))

    phone = kind(spark, tmp_path, folder).cohort.agg({"phone": "max"}).first()[0]
    row = {"call_id": -1, "sale_id": -1, "phone": phone, "period": "202607"}
    row |= {"call_ts": datetime(2026, 7, 31, 23), "sale_date": date(2026, 7, 31)}
    (name,), scanned_partitions, original_scan = kind.streams, [], StoredTable._scan
    row["campaign"] = "HOME" if name == "calls" else "OUT1"
    pq.write_table(make_arrow_table(name, [row]), tmp_path / name / "one.parquet")

    def record_scan(table, folders, *schema):
        scanned_partitions.extend(
            folder.rpartition("=")[2] for folder in folders if table.split_by
        )
        return original_scan(table, folders, *schema)

    monkeypatch.setattr(StoredTable, "_scan", record_scan)
    monkeypatch.setattr(kind, "result", lambda job: None)
    harness.catch_up()
    new_files = set(tmp_path.glob("output/**/*.parquet")) - existing_files
    per_lead_files = [file for file in new_files if "funnel" not in file.parts]
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in per_lead_files) <= 2
    assert set(scanned_partitions) <= {"202607", "2026-07-31"}


def test_running_stream_picks_up_new_files(spark, messy_folder, tmp_path):
    harness = StreamingHarness(
        spark, streaming.LongEffectiveContacts, messy_folder, tmp_path
    )
    harness.land(0, 0.5)
    job = streaming.LongEffectiveContacts(spark, tmp_path / "output", messy_folder)
    dials_stream = streaming.arriving_files(
        spark, tmp_path / "dialer_log", "dialer_log"
    )
    query = job.start(dials_stream, every="1 second")
    try:
        query.processAllAvailable()
        harness.land(0.5, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), build_query("long_contact_phones"), messy_folder)


def test_funnel_recount_includes_newly_loaded_leads(
    spark, frames, messy_folder, tmp_path
):
    StreamingHarness(spark, streaming.ContactFunnel, messy_folder, tmp_path).land(0, 1)
    partial_sources = frames | {"leads": frames["leads"].filter("lead_id < 100")}
    calls_stream = streaming.arriving_files(spark, tmp_path / "calls", "calls")
    streaming.ContactFunnel(spark, tmp_path / "output", partial_sources).start(
        calls_stream
    ).awaitTermination()
    job = streaming.ContactFunnel(spark, tmp_path / "output", frames)
    job.recount()
    assert_matches_sql(job.result(), build_query("cohort_funnels"), messy_folder)


@pytest.mark.parametrize(
    "order", [("dialer_log", "raw_sales"), ("raw_sales", "dialer_log")]
)
def test_confirms_claims_regardless_of_stream_arrival_order(
    spark, messy_folder, tmp_path, order
):
    harness = StreamingHarness(
        spark, streaming.SaleConfirmation, messy_folder, tmp_path
    )
    harness.land(0, 0)
    for name in order:
        harness.land(0, 1, only=name)
        claims_df = harness.catch_up()
    assert_matches_sql(claims_df, build_query("confirmed_claims"), messy_folder)
