"""Reconcile the sales that agents claim on calls with subsequent orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    sequence,
    struct,
    to_date,
)

from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null

# An order confirms claims for the same phone made on its date or up to this many days earlier.
CONFIRMATION_DAYS = 7


def get_first_daily_orders(sales: DataFrame) -> DataFrame:
    """Return the minimum ``sale_id`` per phone and date, which is enough to confirm claims."""
    valid_sales = filter_not_null(sales, "phone", "sale_date")
    return valid_sales.groupBy("phone", "sale_date").agg(
        F.min("sale_id").alias("sale_id")
    )


def confirmable_call_dates(sale_date_col: str = "sale_date") -> Column:
    """Return the call dates whose claims can be confirmed by an order on the given date."""
    return sequence(date_sub(sale_date_col, CONFIRMATION_DAYS), sale_date_col)


def confirming_order_dates(call_date_col: str = "call_day") -> Column:
    """Return the order dates that can confirm a claim made on the given call date."""
    return sequence(call_date_col, date_add(call_date_col, CONFIRMATION_DAYS))


def confirm_claims(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``confirmed`` and the earliest confirming order's ``sale_date`` and ``sale_id``.

    ``orders`` comes from :func:`get_first_daily_orders`. Each order is exploded over its short
    confirmation window, which turns a range join into an equi-join with one lookup row per key.
    """
    earliest_orders = (
        orders.withColumn("_day", explode(confirmable_call_dates()))
        .groupBy("phone", "_day")
        .agg(F.min(struct("sale_date", "sale_id")).alias("_order"))
    )
    dated_claims = claims.withColumn("_day", to_date("call_ts"))
    joined = lookup_join(
        dated_claims, earliest_orders, ["phone", "_day"], exploded=True
    )
    confirmed = col("_order").isNotNull().alias("confirmed")
    return joined.select(
        *claims.columns, confirmed, "_order.sale_date", "_order.sale_id"
    )
