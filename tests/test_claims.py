"""Tests for confirming sales claimed on calls against orders."""

from datetime import date, datetime

from dialbook.operators.claims import confirm_claims, get_first_daily_orders
from tests.support import assert_same_rows, get_max_broadcast_rows, make_source_df


def test_orders_are_not_broadcast_once_per_confirmation_day(spark):
    """Each synthetic phone has an order on 10 July and a claim between 1 and 12 July."""
    phones = [str(3_000_000_000 + n) for n in range(240)]
    sale_date = date(2026, 7, 10)
    orders = [
        {"sale_id": n, "phone": phone, "sale_date": sale_date}
        for n, phone in enumerate(phones)
    ]
    claims = [
        {"call_id": n, "phone": phone, "call_ts": datetime(2026, 7, 1 + n % 12, 9)}
        for n, phone in enumerate(phones)
    ]
    result_df = confirm_claims(
        make_source_df(spark, "dialer_log", claims),
        get_first_daily_orders(make_source_df(spark, "raw_sales", orders)),
    ).select("call_id", "confirmed", "sale_id")

    assert get_max_broadcast_rows(result_df) <= len(orders)
    expected = [
        (n, True, n) if 3 <= 1 + n % 12 <= 10 else (n, False, None) for n in range(240)
    ]
    assert_same_rows(result_df, expected)
