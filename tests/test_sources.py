from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from dialbook.errors import ConcurrentWriteError, SchemaError
from dialbook.operators.rows import stack
from dialbook.sources.schemas import conform_to_schema
from dialbook.sources.stored import NULL_PARTITION, Batch, StoredTable
from dialbook.sources.tables import Tables
from dialbook.sources.workspace import CHECKPOINT_DIR_CONF, get_checkpoint_root, staged
from tests.support import assert_same_rows, with_read_failure, settings, make_source_df


def test_column_mapping_normalizes_case_spaces_and_accents(spark):
    schema = "`Teléfono Móvil` string, `CONTACT PHONE` string, national_id string, "
    schema += "Period int, `Campaña` string, `extra.note` string"
    raw_df = spark.createDataFrame([("0300", "1", "2", 202607, "X", "kept")], schema)
    conformed_df = conform_to_schema(
        raw_df, "leads", {"telefono_movil": "phone", "CAMPANA": "campaign"}
    )
    assert conformed_df.first().asDict() == {
        "phone": "0300",
        "contact_phone": "1",
        "national_id": "2",
        "period": "202607",
        "campaign": "X",
        "extra.note": "kept",
    }


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    calls_df = make_source_df(spark, "calls", []).drop("status")
    with pytest.raises(
        SchemaError, match="status is missing; phone is bigint, not string"
    ):
        conform_to_schema(
            calls_df.withColumn("phone", calls_df.phone.cast("long")), "calls"
        )


def test_column_mapping_rejects_duplicate_target_names(spark):
    with pytest.raises(SchemaError, match="same standard name"):
        conform_to_schema(
            make_source_df(spark, "leads", []), "leads", {"contact_phone": "phone"}
        )


def test_month_filter_includes_sale_at_end_of_last_day(spark):
    sales_df = make_source_df(
        spark, "raw_sales", [{"loaded_at": datetime(2026, 7, 31, 23, 59)}]
    )
    tables = Tables(
        spark, {"raw_sales": sales_df.withColumn("sale_date", sales_df.loaded_at)}
    )
    assert tables.sales("202607").first().sale_date == date(2026, 7, 31)


def test_zoned_timestamp_is_read_in_session_time_zone(spark):
    utc_ts = lit("2026-08-01 03:00:00Z").cast("timestamp")
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        dials_df = make_source_df(spark, "dialer_log", [{}]).withColumn(
            "call_ts", utc_ts
        )
        (dial,) = Tables(spark, {"dialer_log": dials_df}).dialer_log("202607").collect()
    assert dial.call_ts == datetime(2026, 7, 31, 22)


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_root(fake_cluster_session({CHECKPOINT_DIR_CONF: "hdfs://work/"}))
        == "hdfs://work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_root(fake_cluster_session({}))


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(5)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_df.count() == 5 and file.exists()
    assert not file.parent.exists() and file.parent.parent.exists()


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "month string, n int")


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(spark, tmp_path / "a table", "month")
    stored_table.replace(rows(("000001", 1), ("202607", 2), (None, 3), ("a/b:c", 4)))
    return stored_table


def test_partition_values_round_trip(spark, table):
    assert table.parts == {"000001", "202607", NULL_PARTITION, "a/b:c"}
    reopened_table = StoredTable(spark, table.path)
    assert_same_rows(
        reopened_table.read(), [("000001", 1), ("202607", 2), (None, 3), ("a/b:c", 4)]
    )
    assert reopened_table.read(["209901"]).collect() == []


def test_merge_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.read(["000001"]).inputFiles()
    table.merge(rows(("202607", 5), (None, 6)), stack)
    assert table.read(["000001"]).inputFiles() == unaffected_files
    assert sorted(row.n for row in table.read().collect()) == [1, 2, 3, 4, 5, 6]


def test_replace_with_empty_dataframe_drops_partition(table, rows):
    table.replace(rows(), ["202607"])
    assert "202607" not in table.parts


def test_batch_append_is_idempotent(spark, table, rows):
    for batch in (
        Batch("feed", 0),
        Batch("feed", 1),
        Batch("feed", 1),
        Batch("feed", 0),
    ):
        StoredTable(spark, table.path).append(rows(("202608", batch.number)), batch)
    stored_df = StoredTable(spark, table.path).read(["202608"])
    assert_same_rows(stored_df, [("202608", 0), ("202608", 1)])


def test_compaction_preserves_rows_and_last_batch(table, rows):
    table.append(rows(("202607", 5)), Batch("feed"))
    rows_before = table.read().collect()
    table.compact()
    assert_same_rows(table.read(), rows_before)
    assert_same_rows(table.last_batch(), [("202607", 5)])
    assert len(table.read(["202607"]).inputFiles()) == 1
    assert [Path(folder).name for folder in table.unused_folders()] == ["month=202607"]


def test_repeated_appends_are_compacted_without_data_loss(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("dialbook.sources.stored.MAX_FOLDERS_PER_PART", 3)
    for batch_id in range(9):
        table = StoredTable(spark, tmp_path, "month")
        table.append(rows(("202607", batch_id)), Batch("feed", batch_id))
        assert_same_rows(table.last_batch(), [("202607", batch_id)])
    assert len(table.read().inputFiles()) <= 3
    assert sorted(row.n for row in table.read().collect()) == list(range(9))


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table, rows):
    rows_before = table.read().collect()
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(with_read_failure(rows(("202607", 9))))
    table.draft(rows(("202607", 9)))
    assert_same_rows(StoredTable(spark, table.path).read(), rows_before)


def test_second_concurrent_writer_fails(spark, table, rows):
    StoredTable(spark, table.path).append(rows(("202607", 7)))
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(("202607", 8)))


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, table, rows
):
    table.append(rows(("202608", 5)).selectExpr("*", "'x' AS note"))
    assert_same_rows(
        table.read(["202607", "202608"]), [("202607", 2, None), ("202608", 5, "x")]
    )
    with pytest.raises(ValueError, match="another type"):
        table.append(rows(("202608", 5)).selectExpr("month", "'five' AS n"))
