"""Streaming jobs that match incoming orders to leads and calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, explode, to_date

from dialbook.functions.dates import day_in_month
from dialbook.operators.attribution import attribution_aggregates, sales_per_lead
from dialbook.operators.claims import (
    confirm_claims,
    confirmable_call_dates,
    confirming_order_dates,
    get_first_daily_orders,
)
from dialbook.operators.joins import lookup_join
from dialbook.operators.outcomes import Outcomes
from dialbook.operators.rows import filter_not_null, stack
from dialbook.sources.stored import Batch, StoredTable
from dialbook.sources.workspace import cached, staged
from dialbook.streaming.runner import StreamJob

_CLAIM_COLUMNS = ("call_id", "phone", "agent_id", "call_ts")


class SalesAttribution(StreamJob):
    """Attributes incoming sales to the cohort's phones, matching on phone, then national ID.

    Each batch appends only its own attributions, which are aggregated per phone on read.
    """

    streams = ("raw_sales",)

    def prepare(self, sales: DataFrame) -> DataFrame:
        return sales.filter(day_in_month("sale_date", self.campaign.period))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with staged(batch_df) as sales:
            # Pre-filter the cohort to leads that share a join key with the batch.
            candidate_leads = [
                lookup_join(self.cohort, sales.select(key).distinct(), key, "semi")
                for key in ("phone", "national_id")
            ]
            self._credits().append(
                sales_per_lead(stack(*candidate_leads), sales), batch
            )

    def result(self) -> DataFrame:
        return self._credits().read()

    def _credits(self) -> StoredTable:
        aggregates = [
            *attribution_aggregates("first_sale_date"),
            bool_or("by_phone").alias("by_phone"),
        ]
        return self.table(
            "credited", resolve=lambda df: df.groupBy("phone").agg(*aggregates)
        )


class SaleConfirmation(StreamJob):
    """Tracks every sale claimed on a call, with its confirming order if one has arrived.

    Either side may arrive first, with unbounded delay. A stream-stream outer join would need a
    watermark, so both are stored in daily partitions and each batch recomputes the affected days.
    """

    streams = ("dialer_log", "raw_sales")

    def prepare(self, dialer_log: DataFrame, sales: DataFrame) -> DataFrame:
        outcomes = Outcomes(self.tables.dispositions(), self.campaign)
        claims = outcomes.only(
            filter_not_null(dialer_log, "call_ts"), "is_sale"
        ).select(*_CLAIM_COLUMNS)
        return stack(claims, sales.select("sale_id", "phone", "sale_date"))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        orders = self.table("orders", "sale_date")
        claims = self.table("claims", "call_day")
        call_day = to_date("call_ts")
        with cached(batch_df):
            new_orders, pending_claims = get_first_daily_orders(
                batch_df
            ), filter_not_null(batch_df, "call_id")
            orders.append(new_orders, batch)
            affected_days = stack(
                pending_claims.select(call_day.alias("call_day")),
                new_orders.select(explode(confirmable_call_dates()).alias("call_day")),
            ).distinct()
            claim_partitions = claims.parts_of(affected_days)
            order_partitions = orders.parts_of(
                affected_days.select(
                    explode(confirming_order_dates()).alias("sale_date")
                )
            )
            if claims.exists:
                pending_claims = stack(claims.read(claim_partitions), pending_claims)
            pending_claims = pending_claims.select(*_CLAIM_COLUMNS).distinct()
            reconciled = confirm_claims(pending_claims, orders.read(order_partitions))
            claims.replace(
                reconciled.withColumn("call_day", call_day), claim_partitions, batch
            )

    def result(self) -> DataFrame:
        return self.table("claims").read().drop("call_day")
