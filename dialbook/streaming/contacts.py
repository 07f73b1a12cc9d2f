"""Streaming jobs that incrementally update the contact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from dialbook.functions.columns import alias_columns
from dialbook.functions.dates import month_or_unknown
from dialbook.functions.numbers import false_if_null
from dialbook.operators.calls import (
    get_best_calls,
    best_call_sort_key,
    filter_campaign_dials,
    get_latest_calls,
    latest_call_sort_key,
)
from dialbook.operators.cohort import join_campaign_codes
from dialbook.operators.facts import with_best_call
from dialbook.operators.joins import lookup_join
from dialbook.operators.metrics import funnel_aggregates
from dialbook.operators.outcomes import Outcomes
from dialbook.operators.rows import filter_not_null, stack
from dialbook.sources.stored import Batch, StoredTable
from dialbook.sources.workspace import staged
from dialbook.streaming.runner import StreamJob

_DIALLED_PHONE_KEYS = ["period", "call_campaign", "phone"]
_COHORT_KEYS = ["period", "lead_campaign"]
_CONTACT_COLUMNS = ("call_id", "status", "disposition", "duration_sec", "call_ts")


class ContactFunnel(StreamJob):
    """Maintains the contact funnel per campaign and month as each phone's best call changes.

    Each batch appends its new best calls, paired with the calls they supersede, to a change log
    and applies the delta to the funnel, which avoids rewriting a full month of data. Cohort
    membership is stored once, partitioned by month, and a batch reads only the affected months.
    """

    streams = ("calls",)

    def prepare(self, calls: DataFrame) -> DataFrame:
        return calls.withColumnRenamed("campaign", "call_campaign")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        log = self.table("best_call_log", "data_month")
        funnel = self.table("funnel")
        if not log.has_applied(batch):
            log.append(self._improvements(log, batch_df), batch)
        if not funnel.exists:
            self.recount(batch)
            return

        changes = log.last_batch()
        metrics = list(funnel_aggregates())
        members = self.table("members").read(log.parts_of(changes)).drop(log.split_by)
        leads = members.join(changes, _DIALLED_PHONE_KEYS)
        added = self._counted(leads)
        retracted = self._counted(leads.select(*_COHORT_KEYS, "displaced.*"))
        combined = stack(
            funnel.read(), added, retracted.withColumns({m: -col(m) for m in metrics})
        )
        funnel.replace(
            combined.groupBy(_COHORT_KEYS).agg(*[F.sum(m).alias(m) for m in metrics]),
            batch=batch,
        )

    def recount(self, batch: Batch | None = None) -> None:
        """Recompute every cohort's funnel. After loading leads, call this with the job stopped."""
        members = self.table("members", "data_month")
        members.replace(
            self._members().withColumn("data_month", month_or_unknown(col("period")))
        )
        best_calls = get_best_calls(
            self.table("best_call_log").read(), _DIALLED_PHONE_KEYS[:-1]
        )
        leads = with_best_call(members.read(), best_calls, _DIALLED_PHONE_KEYS)
        self.table("funnel").replace(self._counted(leads), batch=batch)

    def result(self) -> DataFrame:
        return self.table("funnel").read()

    def _members(self) -> DataFrame:
        leads = join_campaign_codes(
            self.tables.leads(), self.tables.campaign_codes(), self.campaign
        )
        return (
            filter_not_null(leads, "period")
            .select("lead_campaign", *_DIALLED_PHONE_KEYS)
            .distinct()
        )

    @staticmethod
    def _counted(leads: DataFrame) -> DataFrame:
        return leads.groupBy(_COHORT_KEYS).agg(*alias_columns(funnel_aggregates()))

    @staticmethod
    def _improvements(log: StoredTable, calls: DataFrame) -> DataFrame:
        month = month_or_unknown(col("period"))
        candidates = (
            get_best_calls(calls, _DIALLED_PHONE_KEYS[:-1])
            .drop("attempts")
            .withColumn(log.split_by, month)
        )
        history = candidates.limit(0)
        if log.exists:
            history = log.read(log.parts_of(calls.withColumn(log.split_by, month)))
        current_best = (
            lookup_join(
                history,
                candidates.select(_DIALLED_PHONE_KEYS),
                _DIALLED_PHONE_KEYS,
                "semi",
            )
            .groupBy(_DIALLED_PHONE_KEYS)
            .agg(F.min(best_call_sort_key(history)).alias("displaced"))
        )
        is_unchanged = false_if_null(col("displaced") <= best_call_sort_key(candidates))
        return candidates.join(current_best, _DIALLED_PHONE_KEYS, "left").filter(
            ~is_unchanged
        )


class LongEffectiveContacts(StreamJob):
    """Tracks the cohort's phones whose latest call is a long effective contact.

    The state store holds the latest call of each phone dialled in the month, qualifying or not, so
    a late-arriving older call cannot restore a removed phone. Each batch appends an upsert or a
    tombstone per phone, and reads keep the latest record for each phone.
    """

    streams = ("dialer_log",)

    def prepare(self, dialer_log: DataFrame) -> DataFrame:
        return get_latest_calls(filter_campaign_dials(dialer_log, self.campaign))

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        # The state store commits only if every row is consumed, even in a replayed batch.
        with staged(batch_df) as latest_calls:
            outcomes = Outcomes(self.tables.dispositions(), self.campaign)
            calls = outcomes.describe(latest_calls, "disposition", "is_effective")
            is_long = false_if_null(
                col("duration_sec") >= self.campaign.min_duration_sec
            )
            is_listed = (col("is_effective") & is_long).alias("listed")
            changes = calls.join(self.cohort, "phone").select(
                "phone", *_CONTACT_COLUMNS, is_listed
            )
            self._contacts().append(changes, batch)

    def result(self) -> DataFrame:
        return self._contacts().read().drop("listed")

    def _contacts(self) -> StoredTable:
        def resolve_contacts(changes: DataFrame) -> DataFrame:
            latest_call = min_by(
                struct(*_CONTACT_COLUMNS, "listed"), latest_call_sort_key("call_id")
            )
            phones = changes.groupBy("phone").agg(latest_call.alias("call"))
            return phones.select("phone", "call.*").filter("listed")

        return self.table("contacts", resolve=resolve_contacts)
