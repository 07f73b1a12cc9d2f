"""Tests for dashboard and export publishing: file contents, versioning and failure handling."""

import csv
import io
import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit, udf

from dialbook import DEFAULT_CAMPAIGN, jobs, plans
from dialbook.errors import DataValidationError, SchemaError
from dialbook.jobs.dashboard import (
    get_dashboard_publication,
    publish_daily_dashboard,
    read_daily_metrics,
    refresh_dashboard,
)
from dialbook.jobs.export import (
    export_worked_leads,
    get_export_publication,
    verify_export,
)
from dialbook.jobs.month_end import get_report_pack_publication
from dialbook.operators import skew
from dialbook.operators.checks import require_unique
from dialbook.operators.rows import stack
from dialbook.sources.spreadsheet import read_csv, write_csv
from dialbook.sources.tables import Tables
from tests.support import (
    LARGE_INPUT_CONF,
    with_read_failure,
    settings,
    sources,
    collect_stage_metrics,
    stop_at_commit,
)

PERIOD = DEFAULT_CAMPAIGN.period


def read_published_dashboard(output_dir):
    return json.loads(
        (output_dir / "dashboard" / PERIOD / "dashboard.json").read_text("utf-8")
    )


def test_refresh_replaces_dashboard_only_on_success(spark, frames, tmp_path):
    def refresh(tables, hour):
        refresh_dashboard(
            spark, tables, tmp_path, DEFAULT_CAMPAIGN, datetime(2026, 8, 2, hour, 5)
        )

    refresh(frames, 0)
    first_doc = read_published_dashboard(tmp_path)
    assert (
        len(first_doc) == 21
        and first_doc["fechaActualizacion"] == "02/08/2026 12:05:00 AM"
    )
    assert type(first_doc["venta"]) is int and len(first_doc["noVentaDesglose"]) == 11
    assert None in [row["plan"] for row in first_doc["origenVentas"]]

    refresh(frames, 12)
    second_doc = read_published_dashboard(tmp_path)
    assert second_doc == first_doc | {"fechaActualizacion": "02/08/2026 12:05:00 PM"}

    with pytest.raises(SchemaError):
        refresh(frames | {"calls": frames["calls"].drop("priority")}, 13)
    with pytest.raises(Exception, match="stopped on purpose"):
        refresh(frames | {"raw_sales": with_read_failure(frames["raw_sales"])}, 14)
    assert read_published_dashboard(tmp_path) == second_doc
    assert get_dashboard_publication(spark, tmp_path, PERIOD).current().version == 2


def test_dashboard_with_many_plans_is_not_truncated(spark, tmp_path):
    phones = [str(3_000_000_000 + n) for n in range(100_001)]
    leads = [
        {"phone": phone, "period": PERIOD, "campaign": "XSELL"} for phone in phones
    ]
    sales = [
        {"phone": phone, "plan": phone, "sale_date": date(2026, 7, 1)}
        for phone in phones
    ]
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2m",
        "spark.dialbook.minSliceRows": "5000",
    }
    with settings(spark, LARGE_INPUT_CONF | small_partition_conf):
        tables = sources(spark, leads=leads, raw_sales=sales)
        flattened_df = jobs.dashboard_refresh(spark, tables, tmp_path)
        plan_by_path = dict(
            flattened_df.filter("path LIKE '%/plan'")
            .select("path", "text_value")
            .collect()
        )
    assert plan_by_path == {
        f"origenVentas/{n}/plan": phone for n, phone in enumerate(phones, start=1)
    }
    document = read_published_dashboard(tmp_path)
    assert [entry["plan"] for entry in document["origenVentas"]] == phones
    assert document["detalleTipificacion"] == []


def test_restart_repairs_current_marker_for_committed_day(spark, frames, tmp_path):
    def publish(day):
        publication = get_dashboard_publication(spark, tmp_path, PERIOD)
        return publish_daily_dashboard(
            spark, frames, publication, DEFAULT_CAMPAIGN, datetime(2026, 7, day)
        )

    publish(9)
    with stop_at_commit(1, after=True), pytest.raises(InterruptedError):
        publish(10)
    release_dir = Path(publish(10).path)
    assert (release_dir.parent / "CURRENT").read_text() == f"{release_dir.name}\n"
    assert read_published_dashboard(tmp_path)["fechaActualizacion"].startswith("10/07")


def test_daily_run_scans_dispositions_once(spark, frames, tmp_path):
    unused_statuses_df = spark.range(50_000).select(
        concat(lit("unused "), "id").alias("status")
    )
    stack(frames["dispositions"], unused_statuses_df).write.parquet(f"{tmp_path}/tree")
    tables = frames | {"dispositions": spark.read.parquet(f"{tmp_path}/tree")}
    args = (
        spark,
        tables,
        get_dashboard_publication(spark, tmp_path, PERIOD),
        DEFAULT_CAMPAIGN,
        datetime(2026, 8, 1),
    )
    stages = collect_stage_metrics(spark, lambda: publish_daily_dashboard(*args))
    assert 50_000 <= sum(stage.inputRecords() for stage in stages) < 100_000


def test_large_daily_run_samples_leads_and_sales_once_each(
    spark, messy_folder, tmp_path
):
    publication = get_dashboard_publication(spark, tmp_path, PERIOD)
    skew._sample_hot_keys.cache_clear()
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ):
        publish_daily_dashboard(
            spark, messy_folder, publication, DEFAULT_CAMPAIGN, datetime(2026, 8, 1)
        )
    assert skew._sample_hot_keys.cache_info().misses == 2


@pytest.mark.parametrize("size", [{}, LARGE_INPUT_CONF], ids=["small", "as if large"])
def test_daily_run_handles_nulls_duplicates_and_unknown_statuses(spark, tmp_path, size):
    """Use synthetic customers: one is duplicated, and one matches a sale with a null phone."""
    phone1 = "3000000001"
    phone2 = "3000000002"
    phone3 = "3000000003"
    lead_defaults = {"period": PERIOD, "campaign": "XSELL"}
    lead_keys = [
        (phone1, None),
        (phone1, None),
        (phone2, "D2"),
        (phone3, None),
        (None, "D2"),
    ]
    leads = [
        lead_defaults
        | {"phone": phone, "contact_phone": phone, "national_id": national_id}
        for phone, national_id in lead_keys
    ]
    load_metadata = {"loaded_at": datetime(2026, 7, 1)}
    call_defaults = load_metadata | {
        "period": PERIOD,
        "campaign": "HOME",
        "managed": 1,
        "effective": 1,
    }
    outcomes = [
        (phone1, "NO"),
        (phone1, "NO"),
        (phone2, None),
        (phone3, "unknown"),
        (None, "NO"),
    ]
    calls = [
        call_defaults | {"phone": phone, "status": status} for phone, status in outcomes
    ]
    sales = [
        load_metadata | {"national_id": "D2", "sale_date": date(2026, 7, 1)},
        load_metadata | {"sale_date": date(2026, 7, 1)},
        load_metadata | {"phone": phone3, "sale_date": date(2026, 6, 30)},
    ]
    dispositions = [
        {"status": status, "disposition": "NO VENTA"} for status in ("NO", "NO", None)
    ]
    tables = sources(
        spark, leads=leads, calls=calls, raw_sales=sales, dispositions=dispositions
    )
    publication = get_dashboard_publication(spark, tmp_path, PERIOD)
    with settings(spark, size):
        publish_daily_dashboard(
            spark, tables, publication, DEFAULT_CAMPAIGN, datetime(2026, 8, 1)
        )

    document = read_published_dashboard(tmp_path)
    assert [document[name] for name in ("baseEntregada", "venta", "noVenta")] == [
        3,
        1,
        1,
    ]
    scorecard = [
        (row["disposition"], row["leads"], row["attempts"], row["sales"])
        for row in document["detalleTipificacion"]
    ]
    assert scorecard == [
        (DEFAULT_CAMPAIGN.untyped_label, 2, 2, 1),
        ("NO VENTA", 1, 4, 0),
    ]


def test_staged_tables_must_have_one_row_per_phone(spark):
    phones_df = spark.createDataFrame([("1",), ("2",)], "phone string")
    with pytest.raises(DataValidationError, match="{'doubled': 2}"):
        require_unique(
            "phone", {"fine": phones_df, "doubled": phones_df.union(phones_df)}
        )


def test_daily_versioning_handles_interruptions_reruns_and_backfills(
    spark, messy_folder, tmp_path
):
    tables = Tables(spark, messy_folder)
    days = [datetime(2026, 7, day, 6) for day in (9, 19, 29)]

    def publish(day):
        publish_daily_dashboard(
            spark,
            tables,
            get_dashboard_publication(spark, tmp_path, PERIOD),
            DEFAULT_CAMPAIGN,
            day,
        )

    publish(days[0])
    with stop_at_commit(1), pytest.raises(InterruptedError):
        publish(days[1])
    assert read_published_dashboard(tmp_path)["fechaActualizacion"].startswith("09/07")
    for day in (days[2], days[2], days[1]):
        publish(day)
    assert read_published_dashboard(tmp_path)["fechaActualizacion"].startswith("29/07")

    versions = (
        read_daily_metrics(spark, get_dashboard_publication(spark, tmp_path, PERIOD))
        .orderBy("as_of")
        .collect()
    )
    assert [row[:2] for row in versions] == list(zip(days, (False, False, True)))
    for version in versions:
        metrics = plans.campaign_kpis(spark, tables.as_of(version.as_of)).collect()
        assert all(version[m.metric] == m.value for m in metrics if m.metric in version)
    assert versions[0].sales < versions[2].sales


def csv_files(release):
    return sorted(Path(release.path).glob("*.csv"))


def test_export_files_match_stdlib_csv_writer_output(spark, frames, tmp_path):
    frames["leads"] = frames["leads"].withColumn("Año; de.alta", lit(" x "))
    with settings(spark, LARGE_INPUT_CONF):
        export_df = jobs.worked_lead_export(spark, frames, str(tmp_path))
    files, records = (
        csv_files(get_export_publication(spark, tmp_path, PERIOD).current()),
        [],
    )
    assert len(files) > 1
    for file in files:
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *body = csv.reader(csv_file, delimiter=";")
        assert header == export_df.columns
        expected_csv = io.StringIO()
        csv.writer(expected_csv, delimiter=";").writerows([header, *body])
        assert file.read_bytes() == expected_csv.getvalue().encode("utf-8-sig")
        records += body

    def format_value(value):
        truncated = (
            value.replace(microsecond=0) if isinstance(value, datetime) else value
        )
        return "" if value is None else str(truncated)

    assert sorted(records) == sorted(
        [format_value(value) for value in row] for row in export_df.collect()
    )
    phones = [record[export_df.columns.index("phone")].encode() for record in records]
    assert phones == sorted(phones)


def test_extra_lead_columns_of_any_name_and_type_pass_through(spark, frames, tmp_path):
    extra_columns = {
        "Attempts": lit("theirs"),
        "lead_attempts": lit(7),
        "tags": lit(["a", "b"]),
    }
    frames["leads"] = frames["leads"].withColumns(extra_columns)
    release = export_worked_leads(spark, frames, tmp_path, DEFAULT_CAMPAIGN)
    with csv_files(release)[0].open(encoding="utf-8-sig", newline="") as csv_file:
        record = next(csv.DictReader(csv_file, delimiter=";"))
    extra_values = [
        record[name] for name in ("lead_lead_Attempts", "lead_attempts", "tags")
    ]
    assert extra_values == ["theirs", "7", "[a, b]"] and int(record["attempts"]) > 0


def test_empty_export_writes_single_header_only_file(spark, tmp_path):
    write_csv(spark.range(9).filter("id < 0"), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("part-*")
    assert (file.suffix, file.read_bytes()) == (".csv", b"\xef\xbb\xbfid\r\n")


def test_rerun_replaces_export_only_on_success(spark, frames, tmp_path):
    export_worked_leads(spark, frames, tmp_path, DEFAULT_CAMPAIGN)
    frames_without_sales = frames | {"raw_sales": frames["raw_sales"].filter("false")}
    second_release = export_worked_leads(
        spark, frames_without_sales, tmp_path, DEFAULT_CAMPAIGN
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        failing_frames = frames | {"calls": with_read_failure(frames["calls"])}
        export_worked_leads(spark, failing_frames, tmp_path, DEFAULT_CAMPAIGN)
    assert get_export_publication(spark, tmp_path, PERIOD).current() == second_release
    assert (Path(second_release.path).parent / "CURRENT").read_text() == Path(
        second_release.path
    ).name + "\n"
    assert second_release.details["totals"]["confirmed_sales"] == 0


def test_missing_file_fails_control_totals_check(spark, frames, tmp_path):
    with settings(spark, LARGE_INPUT_CONF):
        export_df = jobs.worked_lead_export(spark, frames, str(tmp_path))
    release = get_export_publication(spark, tmp_path, PERIOD).current()
    partial_df = read_csv(spark, str(csv_files(release)[0]), export_df.columns)
    with pytest.raises(DataValidationError):
        verify_export(partial_df, release.details["totals"])


def test_report_pack_reads_single_snapshot_and_is_not_published_on_mismatch(
    spark, frames, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    frames["raw_sales"], sales_count = (
        frames["raw_sales"].filter(count_reads_udf()),
        frames["raw_sales"].count(),
    )
    sheet = jobs.month_end_report_pack(
        spark, frames, tmp_path, labels={"sales": "Sold"}
    ).collect()
    assert rows_read.value == sales_count
    assert [row.label for row in sheet[11:14]] == ["services_other", "Sold", "no_sale"]
    first_release = get_report_pack_publication(spark, tmp_path, PERIOD).current()
    assert len({file.parent for file in Path(first_release.path).glob("*/*.csv")}) == 8

    original_report = plans.attributed_sales_by_plan
    monkeypatch.setattr(
        plans, "attributed_sales_by_plan", lambda *args: original_report(*args).limit(1)
    )
    with pytest.raises(DataValidationError, match="attributed_sales_by_plan"):
        jobs.month_end_report_pack(spark, frames, tmp_path)
    assert (
        get_report_pack_publication(spark, tmp_path, PERIOD).current() == first_release
    )
