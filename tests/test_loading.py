"""Tests for snapshots, database extracts and quarantine tables."""

import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from dialbook import jobs, plans
from dialbook.errors import DataValidationError
from dialbook.jobs.intake import verify_one_row_per_call
from dialbook.sources.stored import StoredTable
from tests.messy import BAD_LINES, GOOD_LINES
from tests.support import (
    assert_same_rows,
    make_source_df,
)

SOURCE_COLUMN_NAMES = {"phone": "Número de Línea", "sale_date": "FECHA DEL PEDIDO"}
COLUMN_MAP = {"numero de linea": "phone", "fecha del pedido": "sale_date"}


def test_lead_load_preserves_rejected_lines_and_appends_new_files(
    spark, frames, tmp_path
):
    jobs.lead_delivery_load(spark, frames, str(tmp_path))
    rejected = (
        StoredTable(spark, tmp_path / "rejected_lines")
        .read()
        .orderBy("line_no")
        .collect()
    )
    assert [row.raw_line for row in rejected] == BAD_LINES

    lines_df = frames["lead_files"]
    new_df = lines_df.withColumns(
        {"file_name": lit("b.txt"), "line_id": lines_df.line_id + 1000}
    )
    jobs.lead_delivery_load(
        spark, {"lead_files": lines_df.union(new_df)}, str(tmp_path)
    )
    leads = StoredTable(spark, tmp_path / "delivered_leads")
    assert leads.parts == {"202608", "202609"} and leads.read().count() == 2 * len(
        GOOD_LINES
    )


def test_clean_and_quarantined_calls_reconcile_with_source(spark, frames, tmp_path):
    jobs.call_validation_quarantine(spark, frames, str(tmp_path))
    clean_df = StoredTable(spark, tmp_path / "clean_calls").read()
    quarantined_df = (
        StoredTable(spark, tmp_path / "quarantined_calls")
        .read()
        .drop("reasons", "copies")
    )
    assert_same_rows(clean_df.union(quarantined_df), frames["calls"].distinct())


@pytest.mark.parametrize("written", [[1], [1, 2, 2], [1, 2, 3]])
def test_missing_duplicate_or_unexpected_call_fails_validation(spark, written):
    def make_calls_df(ids):
        return make_source_df(spark, "calls", [{"call_id": call_id} for call_id in ids])

    with pytest.raises(DataValidationError):
        verify_one_row_per_call(make_calls_df([1, 2, 2]), make_calls_df(written))
