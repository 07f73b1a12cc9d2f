from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from dialbook import DEFAULT_CAMPAIGN, Campaign, PlanFamily, ReasonRule
from dialbook.config import month_bounds, period_range, shift_period
from dialbook.functions.dates import (
    floor_time,
    is_valid_period,
    timestamp_ntz_literal,
    seconds_between,
)
from dialbook.functions.keys import repaired_phone, usable_phone, valid_phone
from dialbook.functions.numbers import percent, ratio
from dialbook.functions.text import normalize_text_column, normalize_string
from tests.support import settings


def evaluate(spark, *columns, value=None):
    return tuple(
        spark.range(1).select(lit(value).alias("value")).select(*columns).first()
    )


def test_period_helpers():
    assert month_bounds("202402") == (date(2024, 2, 1), date(2024, 2, 29))
    assert shift_period("202601", -1) == "202512"
    assert period_range("202511", "202602") == ["202511", "202512", "202601", "202602"]
    with pytest.raises(ValueError):
        period_range("202602", "202601")


@pytest.mark.parametrize(
    "period", ["2026-07", "202613", "20267", "202607\n", "202607' OR 1=1"]
)
def test_rejects_malformed_period(period):
    with pytest.raises(ValueError):
        Campaign(period=period)


def test_rejects_plan_in_multiple_families():
    with pytest.raises(ValueError, match="plan"):
        Campaign(plan_families=(PlanFamily("a", ("1",)), PlanFamily("b", ("1",))))


def test_campaign_from_parsed_json():
    config = {
        "period": "202501",
        "reason_rules": [{"name": "dear", "any_of": ["CARO"]}],
    }
    expected = Campaign("202501", reason_rules=(ReasonRule("dear", ("CARO",)),))
    assert Campaign.from_dict(config) == expected


def test_ratio_and_percent_are_exact_and_round_half_up(spark):
    large_value = 9_000_000_000_000_000_000
    assert evaluate(
        spark,
        ratio(lit(201), lit(200)),
        percent(lit(1), lit(800)),
        percent(lit(large_value), lit(large_value)),
        percent(lit(0), lit(0)),
    ) == (1.01, 0.13, 100.0, None)


@pytest.mark.parametrize(
    "text, folded",
    [
        ("Desconfía", "DESCONFIA"),
        ("días", "DIAS"),
        (" año  pingüino", " ANO  PINGUINO"),
    ],
)
def test_normalization_uppercases_strips_accents_and_preserves_spaces(
    spark, text, folded
):
    assert (
        evaluate(spark, normalize_text_column("value"), value=text)
        == (folded,)
        == (normalize_string(text),)
    )


@pytest.mark.parametrize(
    "phone, valid, usable, repaired",
    [
        ("0300000001", True, True, "0300000001"),
        ("30000000ñ", True, False, None),
        ("300000000ñ", False, False, None),
        ("0000000000", True, False, None),
        ("+57 (300) 000-0001", False, False, "3000000001"),
    ],
)
def test_phone_validation_and_repair(spark, phone, valid, usable, repaired):
    columns = [
        func("value", DEFAULT_CAMPAIGN)
        for func in (valid_phone, usable_phone, repaired_phone)
    ]
    assert evaluate(spark, *columns, value=phone) == (valid, usable, repaired)


def test_period_with_trailing_newline_is_invalid(spark):
    assert evaluate(spark, is_valid_period("value"), value="202607\n") == (False,)


def test_ntz_timestamps_ignore_daylight_saving(spark):
    before_dst = timestamp_ntz_literal(datetime(2026, 3, 29, 1))
    in_dst_gap = timestamp_ntz_literal(datetime(2026, 3, 29, 2, 40, 0, 7))
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        actual = evaluate(
            spark, seconds_between(before_dst, in_dst_gap), floor_time(in_dst_gap, 1800)
        )
    assert actual == (Decimal("6000.000007"), datetime(2026, 3, 29, 2, 30))
