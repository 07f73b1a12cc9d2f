"""Call-level models: contact probability and status classification from agent comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    explode,
    hour,
    lit,
    regexp_extract_all,
    struct,
    trim,
    weekday,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.errors import DataValidationError
from dialbook.functions.dates import (
    timestamp_ntz_literal,
    seconds_between,
    time_in_month,
)
from dialbook.functions.numbers import false_if_null, is_set
from dialbook.functions.text import normalize_text_column
from dialbook.models.classifier import Classifier, log_bucket, model_path, traits
from dialbook.models.word_weights import WordWeights
from dialbook.operators.calls import CALL_ORDER, deduplicate_calls
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null, get_latest_per_key
from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage


def contact_examples(
    calls: DataFrame, leads: DataFrame, campaign: Campaign
) -> DataFrame:
    """Build features for each call from prior history; ``label`` is whether it was answered.

    Each call adds two events to its phone's timeline: pre-call and finished. Pre-call events sort
    first within a timestamp, which prevents label leakage from the call or a simultaneous one.
    """
    calls = filter_not_null(calls, "call_ts").filter(
        col("phone") != campaign.filler_phone
    )
    is_finished = col("finished")
    call_ts = col("call_ts")
    order_by = ["call_ts", "finished", "call_id"]
    timeline = Sequences(
        calls.withColumn("finished", lit(False)), ["phone"], order_by, copies=True
    )
    events = calls.select(
        "phone", *CALL_ORDER, "campaign", "status", is_set("contacted").alias("label")
    ).withColumn("finished", explode(lit([False, True])))
    pre_call_events = timeline.before(
        events,
        attempts=RunningAggregate.count(is_finished),
        answers=RunningAggregate.count(is_finished & col("label")),
        last=RunningAggregate.greatest(
            when(is_finished, struct(*CALL_ORDER, "status"))
        ),
    ).filter(~is_finished)

    features = traits(
        campaign="campaign",
        weekday=weekday(call_ts),
        hour=hour(call_ts),
        segment_hour=("segment", hour(call_ts)),
        record=(log_bucket("attempts", 2), log_bucket("answers", 2)),
        last_status="last.status",
        last_status_if_never_answered=("last.status", col("answers") == 0),
        rest=log_bucket(seconds_between(col("last.call_ts"), call_ts), 0.25),
    )
    segments = get_latest_per_key(leads, ["phone"], "lead_id", ["segment"])
    enriched_calls = lookup_join(pre_call_events, segments, "phone", like=calls)
    return enriched_calls.select(*CALL_ORDER, features.alias("traits"), "label")


def contact_probability_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Predict the answer probability of each call in the month from its time and call history.

    The model is trained on calls before the month and saved.
    """
    tables = open_tables(spark, source)
    examples = stage(contact_examples(tables.calls(), tables.leads(), campaign))
    training_set = examples.filter(
        col("call_ts") < timestamp_ntz_literal(campaign.first_day)
    )
    path = model_path(spark, output, "contact_probability")
    classifier = Classifier.train(training_set, [False, True], path)
    return classifier.predict(
        examples.filter(time_in_month("call_ts", campaign.period))
    ).select(
        "call_id",
        classifier.chance_of(True).alias("probability"),
        col("label").alias("answered"),
    )


def comment_features(comment_col: str = "comments") -> Column:
    """Return the sorted, distinct words of a full comment, ignoring case and accents."""
    return array_sort(
        array_distinct(
            regexp_extract_all(normalize_text_column(comment_col), lit(r"(\p{L}+)"))
        )
    )


def comment_status_classifier(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Predict each call's status from the agent's comment and return it with the recorded status.

    The model is trained on labelled calls before the month and saved. All other commented calls
    are returned: a high-confidence prediction can fill a missing status or flag a suspect one.
    """
    commented_calls = (
        open_tables(spark, source).dialer_log().filter(trim("comments") != "")
    )
    examples = deduplicate_calls(
        commented_calls,
        "call_ts",
        col("status").alias("label"),
        comment_features().alias("traits"),
    )
    examples = stage(examples)
    is_training = (
        false_if_null(col("call_ts") < timestamp_ntz_literal(campaign.first_day))
        & col("label").isNotNull()
    )
    training_set = examples.filter(is_training)
    if training_set.isEmpty() and not examples.isEmpty():
        raise DataValidationError(
            f"no commented call before {campaign.first_day} to learn from"
        )

    model = WordWeights.train(training_set, model_path(spark, output, "comment_status"))
    return model.predict(examples.filter(~is_training)).select(
        "call_id",
        col("label").alias("status"),
        col("likeliest").alias("suggested_status"),
        "confidence",
    )
