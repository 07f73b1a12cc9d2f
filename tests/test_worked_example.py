"""Tests on a synthetic month small enough to verify by hand, with one row per edge case."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from dialbook import Campaign, PlanFamily, ReasonRule, jobs, plans
from dialbook.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, sources

JANUARY = Campaign(period="202401")
PRICE_DISPOSITION = "NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRECIO"
P1, P2, P3, P4, P5, P6, P7, P8, P9 = (str(3000000000 + n) for n in range(1, 10))


def table(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def january_timestamp(day):
    return datetime(2024, 1, day, 10)


LEADS = table(
    "phone contact_phone national_id period campaign",
    (P1, P1, "D1"),
    (P2, P2, "D2"),
    (P2, P2, "D0"),  # duplicate phone with a lower national ID
    (P3, P3, "D3"),
    (P4, P4, "D3"),  # duplicate national ID, never dialed
    (P5, P9, "D5"),  # contact phone differs from the lead's phone
    (P6, P6, "D6"),
    (P7, P7, "D7", "202401", "OTHER"),
    (P8, P8, "D8", "202312"),
    ("300123", "300123", "D9"),
    period="202401",
    campaign="XSELL",
)
CALLS = table(
    "call_id phone status managed contacted effective priority call_ts campaign",
    (
        1,
        P1,
        "S00",
        1,
        1,
        1,
        1,
        january_timestamp(5),
    ),  # priority takes precedence over recency
    (2, P1, "S22", 1, 0, 0, 9, january_timestamp(20)),
    (3, P2, "S03", 1, 1, 1, 2, january_timestamp(6)),
    (4, P2, "S02", 1, 1, 1, 2, january_timestamp(7)),  # recency breaks priority ties
    (5, P3, "S00", 1, 1, 1, 1, january_timestamp(8)),
    (
        6,
        P3,
        "S24",
        1,
        0,
        0,
        None,
        january_timestamp(2),
    ),  # null priority sorts first; status is unmapped
    (7, P5, "S21", 1, 1, 0, 5, january_timestamp(9)),
    (8, P6, "S22", 1, 0, 0, 9, january_timestamp(10)),
    (9, P6, "S00", 1, 1, 1, 1, january_timestamp(11), "MOBILE"),
    period="202401",
    campaign="HOME",
)
DIALS = table(
    "call_id phone status duration_sec call_ts",
    (1, P1, "S00", 400, january_timestamp(5)),  # superseded by the next call
    (2, P1, "S22", 5, january_timestamp(20)),
    (3, P2, "S02", 180, datetime(2024, 1, 31, 23, 59, 59)),
    (4, P2, "S22", 5, datetime(2024, 2, 1)),
    (5, P3, "S00", 179, january_timestamp(8)),
    (6, P5, "S21", 300, january_timestamp(9)),
    (7, P6, "S00", None, january_timestamp(10)),
    campaign="OUT1",
)
SALES = table(
    "phone national_id sale_date plan internet voice tv",
    (P1, "D1", date(2024, 1, 5), "5116", 1, 0, 0),
    (P1, "D1", date(2024, 1, 31), "5143", 0, 1, 1),  # merged with the sale above
    (
        "3900000001",
        "D3",
        date(2024, 1, 10),
        "5116_F",
        1,
        1,
        None,
    ),  # attributed to two phones
    (P7, "D6", date(2024, 1, 12), None, 1, 0, 0),  # counted on the dashboard only
    (
        "3900000002",
        "D0",
        date(2024, 1, 15),
        "999",
        0,
        0,
        1,
    ),  # counted in the export only
    (P5, "D5", date(2024, 2, 1), "5116", 1, 1, 1),
    (None, "DX", date(2024, 1, 16), "999", 1, 0, 0),
    (
        P6,
        "D6",
        date(2023, 12, 15),
        "5116",
        1,
        0,
        0,
    ),  # counted in the period scorecard only
)
DISPOSITION_TREE = table(
    "status disposition contact_type",
    ("S00", "VENTA"),
    ("S02", PRICE_DISPOSITION),
    ("S02", "ANTIGUA", "ANTIGUA"),
    ("S03", "NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-INTERNET"),
    ("S21", "VOLVER A LLAMAR", "CONTACTOS NO EFECTIVOS"),
    ("S22", "NO CONTESTA", "NO CONTACTOS"),
    contact_type="CONTACTOS EFECTIVOS",
)


@pytest.fixture(scope="module")
def month(spark):
    """Return sources with only the required columns; core reports need no row IDs or load times."""
    source_dfs = sources(
        spark,
        leads=LEADS,
        calls=CALLS,
        dialer_log=DIALS,
        raw_sales=SALES,
        dispositions=DISPOSITION_TREE,
    )
    return {name: df.select(*SCHEMAS[name].required) for name, df in source_dfs.items()}


def test_campaign_kpis(spark, month):
    values = [row.value for row in plans.campaign_kpis(spark, month, JANUARY).collect()]
    assert values == [6, 5, 3, 2, 1, 2, 2, 4, 1, 3, 1, 1, 4, 1, 1, 1] + [0] * 15


def test_campaign_kpis_use_configured_plan_families_and_reason_rules(spark, month):
    campaign = replace(
        JANUARY,
        plan_families=(PlanFamily("fibre 1.0", ("5143", "5116_F")),),
        reason_rules=(
            ReasonRule("too_dear", ("précio", "caro"), all_of=("no venta",)),
        ),
    )
    rows = plans.campaign_kpis(spark, month, campaign).collect()
    assert [tuple(row) for row in rows[6:]] == [
        (7, "households_fibre 1.0", 3),
        (8, "services_fibre 1.0", 7),
        (9, "households_other", 1),
        (10, "services_other", 1),
        (11, "sales", 4),
        (12, "too_dear", 1),
    ]


def test_attributed_sales_are_all_in_lead_base(spark, month):
    report_df = plans.attributed_sales_by_plan(
        spark, month, replace(JANUARY, report_label="Hogar")
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("Hogar", "5116_F", 2, 2, 100, 0, 0),
        ("Hogar", None, 1, 1, 100, 0, 0),
        ("Hogar", "5143", 1, 1, 100, 0, 0),
    ]


def test_duplicate_leads_inflate_disposition_scorecard(spark, month):
    assert_same_rows(
        plans.disposition_scorecard(spark, month, JANUARY),
        [
            ("VENTA", 1, 2, 2.0, 1, 1, 100.0),
            (PRICE_DISPOSITION, 1, 4, 4.0, 2, 2, 200.0),
            ("Sin Tipificacion", 1, 2, 2.0, 0, 1, 100.0),
            ("NO CONTESTA", 1, 1, 1.0, 0, 0, 0.0),
        ],
    )


def test_worked_lead_export(spark, month, tmp_path):
    export_df = jobs.worked_lead_export(spark, month, str(tmp_path), JANUARY)
    assert_same_rows(
        export_df.select("phone", "sale_confirmed"),
        [(P1, "SI"), (P2, "SI"), (P2, "SI"), (P3, "SI"), (P6, "NO")],
    )


def test_long_effective_contacts_use_only_latest_call(spark, month):
    contacts_df = plans.long_effective_contacts(spark, month, JANUARY)
    assert_same_rows(
        contacts_df.select("phone", "national_id", "duration_sec"),
        [(P2, "D0", 180), (P2, "D2", 180)],
    )


def test_sales_origin(spark, month):
    in_base_metrics = (1, 1, 100.0, 0, 0.0)
    out_of_base_metrics = (1, 0, 0.0, 1, 100.0)
    assert_same_rows(
        plans.sales_origin(spark, month, JANUARY).drop("campaign"),
        [(plan, *in_base_metrics) for plan in ("5116", "5143", None)]
        + [(plan, *out_of_base_metrics) for plan in ("5116_F", "999")],
    )


def test_sales_origin_percentages_are_null_for_plan_with_only_null_phones(spark):
    source_dfs = sources(
        spark, raw_sales=[{"plan": "999", "sale_date": date(2024, 1, 2)}]
    )
    assert_same_rows(
        plans.sales_origin(spark, source_dfs, JANUARY),
        [("XSELL", "999", 0, 0, None, 0, None)],
    )


def test_period_scorecard(spark, month):
    assert_same_rows(
        plans.period_scorecard(spark, month, JANUARY),
        [
            ("VENTA", 1, 1, 1.0, 1, 1, 100.0),
            (PRICE_DISPOSITION, 1, 2, 2.0, 2, 0, 0.0),
            (None, 1, 1, 1.0, 0, 0, 0.0),
            ("NO CONTESTA", 1, 1, 1.0, 0, 1, 100.0),
        ],
    )


def test_dashboard_totals(spark, month, tmp_path):
    rows = jobs.dashboard_refresh(spark, month, str(tmp_path), JANUARY).collect()
    values_by_path = {row.path: row.number_value for row in rows}
    assert (
        values_by_path["totalHogares"] == values_by_path["totalHogaresSoloArroba"] == 4
    )
    assert values_by_path["totalServicios"] == 8
