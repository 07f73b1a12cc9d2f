import json
import shutil

import pytest

from dialbook.cli import main
from dialbook.sources.stored import StoredTable
from dialbook.sql import build_query
from tests.support import assert_matches_sql


@pytest.fixture
def month(spark, messy_folder, tmp_path):
    return [
        "--input",
        messy_folder,
        "--output",
        str(tmp_path / "out"),
        "--period",
        "202607",
    ]


def test_report_uses_campaign_config(spark, month, tmp_path):
    (tmp_path / "campaign.json").write_text(json.dumps({"lead_campaign": "XSELL_B"}))
    options = ["--campaign", str(tmp_path / "campaign.json"), "--format", "json"]
    main(["report", "attributed_sales_by_plan", *month, *options])
    assert {
        row.campaign for row in spark.read.json(str(tmp_path / "out")).collect()
    } == {"XSELL_B"}


def test_dashboard_and_export_sales_totals_match(month, tmp_path, capsys):
    main(["export", *month])
    totals = json.loads(capsys.readouterr().out)
    main(["dashboard", *month])
    dashboard = json.loads(
        (tmp_path / "out/dashboard/202607/dashboard.json").read_text("utf-8")
    )
    assert totals["confirmed_sales"] == sum(
        row["sales"] for row in dashboard["detalleTipificacion"]
    )


def test_run_stores_job_result(spark, month, messy_folder, tmp_path):
    main(["run", "next_dial_list", *month])
    result_df = StoredTable(
        spark, tmp_path / "out/results/next_dial_list/202607"
    ).read()
    assert_matches_sql(result_df, build_query("next_dial_list"), messy_folder)


def test_load_then_merge_from_snapshot(spark, messy_folder, tmp_path):
    main(["load", f"calls={messy_folder}/calls.parquet", "--output", str(tmp_path)])
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    for since, until in (("2026-01-01", "2026-07-10"), ("2026-07-10", "2027-01-01")):
        main(["merge-calls", *path_args, "--since", since, "--until", until])
    with pytest.raises(ValueError, match="overlap"):
        main(
            [
                "merge-calls",
                *path_args,
                "--since",
                "2026-07-01",
                "--until",
                "2026-07-20",
            ]
        )
    best_calls_df = (
        StoredTable(spark, tmp_path / "best_calls").read().drop("data_month")
    )
    assert_matches_sql(best_calls_df, build_query("all_best_calls"), messy_folder)


def test_stream_processes_available_data_and_stops(
    spark, month, messy_folder, tmp_path
):
    (tmp_path / "landing/raw_sales").mkdir(parents=True)
    shutil.copy(f"{messy_folder}/raw_sales.parquet", tmp_path / "landing/raw_sales")
    main(
        ["stream", "sales-attribution", *month, "--landing", str(tmp_path / "landing")]
    )
    credited_df = StoredTable(spark, tmp_path / "out/credited").read()
    assert_matches_sql(credited_df, build_query("credited_sales"), messy_folder)


def test_list_prints_names_and_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"campaign_kpis", "next_dial_list", "lead_segments", "redial-bursts"} <= set(
        descriptions
    )


def test_rejects_unknown_table_and_source_names(spark, messy_folder, tmp_path):
    with pytest.raises(FileNotFoundError, match="not a stored table"):
        main(["compact", str(tmp_path)])
    with pytest.raises(ValueError, match="none of the sources"):
        main(["load", f"lead={messy_folder}/leads.parquet", "--output", str(tmp_path)])


def test_propagates_errors(month):
    with pytest.raises(ValueError, match="yyyyMM"):
        main(["dashboard", *month[:-1], "July"])
