"""Boundary tests for reports, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from dialbook import jobs, plans
from tests.support import assert_same_rows, sources

A, B, C, D = PHONES = [f"300000000{n}" for n in range(4)]
NOON = datetime(2026, 7, 6, 12)
JULY_CALL = {"period": "202607", "campaign": "HOME"}
OFFER_DISPOSITION = "NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA"


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def with_sequential_ids(id_col, *rows):
    return [{id_col: row_id} | row for row_id, row in enumerate(rows, start=1)]


def july_leads(*rows):
    return with_sequential_ids(
        "lead_id", *({"period": "202607", "campaign": "XSELL"} | row for row in rows)
    )


def test_each_reason_counts_matching_dispositions(spark):
    dispositions = [
        f"{OFFER_DISPOSITION}-Internet",
        f"{OFFER_DISPOSITION}-PRODUCTO",
        f"{OFFER_DISPOSITION}-TV",
        "mala experiencia",
        f"{OFFER_DISPOSITION}-VOZ",
        "CLIENTE PIDE NO VOLVER A LLAMAR",
        "YA TIENE SERVICIO",
        "PERMANENCIA ACTIVA",
        "NO APTO-CARTERA",
        "SIN COBERTURA",
        "NO ACEPTA DTH",
        "NO VENTA-MINTIC",
        "AGENDA-MINTIC",
        "CORPORATIVO",
        "MEJORES PROMOCIONES",
        "DESCONFÍA",
        "ANTES DE 90 DÍAS",
        "ANTES DE 90 DIAS",
    ]
    # The nth disposition has n effective contacts and one non-effective call.
    outcomes = [
        (text, int(n > 0))
        for size, text in enumerate(dispositions, 1)
        for n in range(size + 1)
    ]
    calls = [
        JULY_CALL
        | {"phone": str(3_000_000_000 + n), "status": text, "effective": effective}
        for n, (text, effective) in enumerate(outcomes)
    ]
    tables = sources(
        spark,
        leads=july_leads(*({"phone": call["phone"]} for call in calls)),
        calls=calls,
        dispositions=[{"status": text, "disposition": text} for text in dispositions],
    )
    values = [row.value for row in plans.campaign_kpis(spark, tables).collect()]
    assert values[13:] == [
        23,
        11,
        0,
        3,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
        14,
        15,
        16,
        35,
    ]


def test_scorecard_dashboard_reconciliation_reports_each_mismatch_cause(spark):
    contact_phones = {A: B, C: C, D: D}
    managed_flags = {A: 1, B: 1, C: 0, D: 1}
    tables = sources(
        spark,
        leads=july_leads(
            *({"phone": a, "contact_phone": b} for a, b in contact_phones.items())
        ),
        calls=[
            JULY_CALL | {"phone": phone, "managed": flag}
            for phone, flag in managed_flags.items()
        ],
    )
    expected = [
        (A, "dashboard", "not_a_contact_phone"),
        (B, "scorecard", "not_an_assigned_phone"),
        (C, "scorecard", "best_call_not_managed"),
    ]
    assert_same_rows(plans.scorecard_dashboard_reconciliation(spark, tables), expected)


def test_callback_is_on_time_up_to_exactly_48_hours(spark):
    callback_requests = [
        {"phone": phone, "status": "CB", "call_ts": NOON} for phone in (A, B, C)
    ]
    waits = {A: 172_800.9, B: 172_801, C: 0}
    follow_ups = [
        {"phone": phone, "call_ts": seconds_after_noon(wait)}
        for phone, wait in waits.items()
    ]
    calls = with_sequential_ids("call_id", *callback_requests, *follow_ups)
    dispositions = [{"status": "CB", "disposition": "Agenda"}]
    tables = sources(
        spark, calls=[JULY_CALL | call for call in calls], dispositions=dispositions
    )
    result_df = plans.callback_follow_up(spark, tables).select(
        "phone", "wait_sec", "verdict"
    )
    assert_same_rows(
        result_df, [(A, 172_800, "on_time"), (B, 172_801, "late"), (C, None, "missed")]
    )


def test_rolling_call_count_excludes_call_exactly_one_week_old(spark):
    week_sec = 168 * 3600
    dials = [
        {"phone": phone, "call_ts": seconds_after_noon(week_sec)}
        for phone in (A, B)
        for _ in range(10)
    ]
    dials += [
        {"phone": A, "call_ts": seconds_after_noon(0)},
        {"phone": B, "call_ts": seconds_after_noon(0.000001)},
    ]
    tables = sources(spark, dialer_log=with_sequential_ids("call_id", *dials))
    assert_same_rows(
        plans.overdialled_phones(spark, tables),
        [(B, 11, 10, seconds_after_noon(week_sec))],
    )


def test_gap_of_exactly_30_minutes_does_not_end_session(spark):
    spans = [(0, 100), (50, 150), (2000, 500), (4301, None)]
    dials = [
        {"agent_id": 1, "call_ts": seconds_after_noon(start), "duration_sec": sec}
        for start, sec in spans
    ]
    tables = sources(spark, dialer_log=with_sequential_ids("call_id", *dials))
    expected = [
        (1, seconds_after_noon(0), seconds_after_noon(2500), 3, 700.0, 0.28),
        (1, seconds_after_noon(4301), seconds_after_noon(4301), 1, 0.0, None),
    ]
    assert_same_rows(plans.agent_work_sessions(spark, tables), expected)


def test_sale_lookback_window_is_exactly_30_days(spark):
    timestamps = [
        datetime(2026, 6, 30, 23, 59, 59),
        datetime(2026, 7, 1),
        datetime(2026, 8, 1),
    ]
    calls = with_sequential_ids(
        "call_id", *({"phone": A, "effective": 1, "call_ts": ts} for ts in timestamps)
    )
    sale = {"sale_id": 9, "phone": A, "sale_date": date(2026, 7, 31), "loaded_at": NOON}
    result_df = plans.sale_last_effective_call(
        spark, sources(spark, calls=calls, raw_sales=[sale])
    )
    assert_same_rows(result_df, [(9, 1, 2, timestamps[1], None, 30)])


def test_only_calls_strictly_after_first_opt_out_are_breaches(spark):
    tables = sources(
        spark,
        calls=[
            {"phone": A, "status": "N", "call_ts": seconds_after_noon(sec)}
            for sec in (0, 999_999)
        ],
        dialer_log=with_sequential_ids(
            "call_id",
            *({"phone": A, "call_ts": seconds_after_noon(s)} for s in (0, 1, 43_200)),
        ),
        dispositions=[
            {"status": "N", "disposition": "Cliente pide no volver a llamar"}
        ],
    )
    result_df = plans.do_not_call_breaches(spark, tables)
    result_df = result_df.select("call_id", "requested_at", "days_after")
    assert_same_rows(result_df, [(2, NOON, 0), (3, NOON, 1)])


def test_call_superseded_within_same_load_creates_no_history_version(spark):
    arrivals = [(5, 0), (3, 10), (2, 10), (4, 20), (1, 30)]
    calls = [
        JULY_CALL
        | {"phone": A, "priority": priority, "loaded_at": seconds_after_noon(s)}
        for priority, s in arrivals
    ]
    history_df = jobs.best_call_history(
        spark, sources(spark, calls=with_sequential_ids("call_id", *calls))
    )
    expected = [
        (1, 1, seconds_after_noon(0), seconds_after_noon(10)),
        (2, 3, seconds_after_noon(10), seconds_after_noon(30)),
        (3, 5, seconds_after_noon(30), None),
    ]
    assert_same_rows(history_df.drop("phone", "status"), expected)


def test_late_assigned_lead_is_censored_at_end_of_observation(spark):
    early_leads = [
        {"phone": phone, "assigned_on": date(2026, 7, 1)} for phone in (A, B, C)
    ]
    tables = sources(
        spark,
        leads=july_leads(*early_leads, {"phone": D, "assigned_on": date(2026, 7, 31)}),
        raw_sales=[
            {"phone": p, "sale_date": date(2026, 7, day)} for p, day in ((A, 1), (B, 3))
        ],
    )
    survival_df = plans.days_to_sale_survival(spark, tables).filter(
        "day_offset IN (0, 1, 2, 30)"
    )
    assert_same_rows(
        survival_df,
        [(0, 4, 1, 0.75), (1, 2, 0, 0.75), (2, 2, 1, 0.375), (30, 1, 0, 0.375)],
    )


def test_single_null_key_is_a_violation_but_redialled_phone_is_not(spark):
    tables = sources(
        spark,
        leads=july_leads({"phone": "", "contact_phone": A}, {"phone": ""}),
        calls=with_sequential_ids("call_id", *[JULY_CALL | {"phone": A}] * 2),
    )
    expected = [("lead_phone", "", 2), ("lead_contact_phone", None, 1)]
    assert_same_rows(plans.key_violations(spark, tables), expected)


def test_shift_start_is_inclusive_and_end_is_exclusive(spark):
    hours = [(0, 2), (1, 3), (10, 14), (13, 15)]
    shifts = [
        {
            "agent_id": 1,
            "starts_at": seconds_after_noon(3600 * a),
            "ends_at": seconds_after_noon(3600 * b),
        }
        for a, b in hours
    ]
    dials = [
        {"agent_id": 1, "call_ts": seconds_after_noon(3600 * hour)}
        for hour in (0, 3, 12.5)
    ]
    tables = sources(
        spark,
        agent_shifts=with_sequential_ids("shift_id", *shifts) * 2,
        dialer_log=with_sequential_ids("call_id", *dials),
    )
    expected = [
        (1, date(2026, 7, 6), 3, 1, 25_200, 2, 1),
        (1, date(2026, 7, 7), 1, 1, 7200, 1, 0),
    ]
    assert_same_rows(plans.agent_roster_adherence(spark, tables), expected)


def test_refresh_includes_rows_loaded_exactly_at_6am_cutoff(spark):
    cutoff = datetime(2026, 7, 7, 6)
    load_times = [datetime(2026, 7, 1)] + [cutoff] * 97
    load_times += [cutoff + timedelta(microseconds=1), cutoff + timedelta(9)]
    calls = with_sequential_ids(
        "call_id", *({"call_ts": NOON, "loaded_at": ts} for ts in load_times)
    )
    result_df = plans.source_arrival_delay(
        spark, sources(spark, calls=calls + calls[-1:])
    )
    assert_same_rows(result_df, [("calls", NOON.date(), 100, 98, 0.98, 2, 10)])


def test_uplift_compares_dialled_and_undialled_leads_per_segment(spark):
    tables = sources(
        spark,
        leads=july_leads(
            *({"phone": p, "segment": "x" if p != D else None} for p in PHONES)
        ),
        calls=[JULY_CALL | {"phone": phone} for phone in (A, B, D)],
        raw_sales=[{"phone": A, "sale_date": NOON.date()}],
    )
    without_control, with_control = (
        plans.dialling_sales_uplift(spark, tables).orderBy("segment").collect()
    )
    assert without_control == (None, 1, 0, 0, 0, None, None, None)
    assert with_control[1:] == pytest.approx((2, 1, 1, 0, 0.5, 0.125**0.5, 1.0))


def test_higher_priority_unanswered_call_lowers_funnel_from_its_call_date(spark):
    answered_call = {
        "priority": 2,
        "contacted": 1,
        "effective": 1,
        "call_ts": datetime(2026, 6, 30),
    }
    unanswered_call = {"priority": 1, "call_ts": datetime(2026, 7, 2, 23, 59, 59)}
    tables = sources(
        spark,
        leads=july_leads({"phone": A, "national_id": "7"}),
        calls=[
            JULY_CALL | {"phone": A, "managed": 1} | call
            for call in (answered_call, unanswered_call)
        ],
        raw_sales=[
            {"national_id": "7", "sale_date": date(2026, 7, day)} for day in (3, 9)
        ],
    )
    daily_rows = (
        plans.funnel_month_to_date(spark, tables).orderBy("report_day").collect()
    )
    assert [row[1:] for row in daily_rows] == [(1, 1, 1, 0), (1, 0, 0, 0)] + [
        (1, 0, 0, 1)
    ] * 29


def test_order_is_credited_to_agent_of_latest_version_and_ties_share_rank(spark):
    dial = {"agent_id": 1, "status": "V", "call_ts": NOON}
    dials = with_sequential_ids(
        "call_id", *(dial | {"duration_sec": sec} for sec in (179, 180, -1, None))
    )
    versions = [
        {
            "sale_id": sale,
            "agent_id": agent,
            "loaded_at": seconds_after_noon(agent),
            "sale_date": NOON.date(),
        }
        for sale, agent in ((1, 1), (1, 2), (2, 3))
    ]
    dispositions = [
        {"status": "V", "disposition": "Vénta", "contact_type": "Contactos efectivos"}
    ]
    tables = sources(
        spark, dialer_log=dials * 2, raw_sales=versions, dispositions=dispositions
    )
    expected = [
        (1, 4, 1, 4, 179.5, 0, 3),
        (2, 0, 0, 0, None, 1, 1),
        (3, 0, 0, 0, None, 1, 1),
    ]
    assert_same_rows(plans.agent_scorecard(spark, tables).drop("work_month"), expected)
