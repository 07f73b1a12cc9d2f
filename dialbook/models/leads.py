"""Models based on lead attributes: conversion scoring, plan recommendation and segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    log,
    row_number,
    stddev_pop,
    struct,
    trim,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign, shift_period
from dialbook.functions.dates import day_in_month, is_valid_period, month_of
from dialbook.functions.keys import valid_phone
from dialbook.functions.products import plan_family
from dialbook.functions.text import normalize_text_column
from dialbook.models.classifier import Classifier, log_bucket, model_path, traits
from dialbook.operators.attribution import current_orders
from dialbook.operators.cohort import filter_cohort_leads
from dialbook.operators.joins import lookup_join, with_match_flag
from dialbook.operators.rows import get_latest_per_key, stack
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage

NUMERIC_ATTRIBUTES = ("tenure_months", "monthly_fee", "data_mb")
ATTRIBUTES = ("city", "segment", *NUMERIC_ATTRIBUTES)
_CLUSTERING_STARTS = 3


def lead_features(**extra_features: Column | str) -> Column:
    """Build the feature array from the lead ``ATTRIBUTES`` columns and any extra features."""
    return traits(
        city=normalize_text_column(trim("city")),
        segment="segment",
        tenure=log_bucket("tenure_months"),
        fee=log_bucket("monthly_fee", 2),
        data=log_bucket("data_mb", 2),
        segment_data=("segment", log_bucket("data_mb", 0.5)),
        **extra_features,
    )


def conversion_examples(
    leads: DataFrame, sales: DataFrame, campaign: Campaign
) -> DataFrame:
    """Build one example per month and campaign phone; ``label`` marks a sale in that month."""
    campaign_leads = leads.filter(
        (col("campaign") == campaign.lead_campaign)
        & valid_phone("phone", campaign)
        & is_valid_period("period")
    )
    keys = ["period", "phone"]
    times_assigned = row_number().over(Window.partitionBy("phone").orderBy("period"))
    features = get_latest_per_key(campaign_leads, keys, "lead_id", ATTRIBUTES).select(
        *keys, lead_features(times_assigned=log_bucket(times_assigned)).alias("traits")
    )
    return with_match_flag(
        features, sales.withColumn("period", month_of("sale_date")), keys, "label"
    )


def lead_conversion_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    training_months: int = 3,
) -> DataFrame:
    """Predict the conversion probability of each lead in the month.

    The model is trained on the preceding ``training_months`` and saved. ``bought`` is the actual
    outcome to date, for evaluating the scores.
    """
    tables = open_tables(spark, source)
    period = campaign.period
    examples = conversion_examples(tables.leads(), tables.sales(), campaign)
    is_training = col("period").between(
        shift_period(period, -training_months), shift_period(period, -1)
    )
    path = model_path(spark, output, "lead_conversion")
    classifier = Classifier.train(examples.filter(is_training), [False, True], path)
    return classifier.predict(examples.filter(col("period") == period)).select(
        "phone", classifier.chance_of(True).alias("score"), col("label").alias("bought")
    )


def plan_family_recommendation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Recommend a plan family from lead attributes for each of the month's orders by known leads.

    The model is trained on earlier orders and saved, so agents can pitch the recommendation first.
    """
    tables = open_tables(spark, source)
    orders = current_orders(tables.sales(), "phone", "sale_date", "plan")
    leads_with_phone = tables.leads().filter(col("phone") != campaign.filler_phone)
    latest_leads = get_latest_per_key(
        leads_with_phone, ["phone"], "lead_id", ATTRIBUTES
    )
    examples = lookup_join(
        orders, latest_leads, "phone", "inner", like=tables.sales()
    ).withColumns({"traits": lead_features(), "label": plan_family(campaign)})
    training_set = examples.filter(col("sale_date") < campaign.first_day)
    path = model_path(spark, output, "plan_family")
    classifier = Classifier.train(training_set, campaign.family_names, path)
    return classifier.predict(
        examples.filter(day_in_month("sale_date", campaign.period))
    ).select(
        "sale_id",
        col("label").alias("actual_family"),
        col("likeliest").alias("recommended_family"),
    )


def lead_segments(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    profiles: int = 4,
) -> DataFrame:
    """Cluster the month's leads into profiles by tenure, monthly fee and data usage with k-means.

    The features are log-transformed and standardized. A lead with a missing or non-positive value
    for any of them gets a null profile.
    """
    cohort_leads = filter_cohort_leads(
        open_tables(spark, source).leads(campaign.period), campaign
    )
    leads = get_latest_per_key(cohort_leads, ["phone"], "lead_id", NUMERIC_ATTRIBUTES)
    leads = stage(leads.withColumns({name: log(name) for name in NUMERIC_ATTRIBUTES}))
    is_complete = sum(map(col, NUMERIC_ATTRIBUTES)).isNotNull()
    incomplete_leads = leads.filter(~is_complete).select(
        "phone", lit(None).cast("int").alias("profile")
    )

    points = leads.filter(is_complete)
    stats = points.agg(
        *[struct(avg(name), stddev_pop(name)) for name in NUMERIC_ATTRIBUTES]
    ).first()
    if stats[0][0] is None:
        return incomplete_leads
    scaled = [
        (col(name) - mean) / (std or 1.0)
        for name, (mean, std) in zip(NUMERIC_ATTRIBUTES, stats)
    ]
    points = points.select("phone", array_to_vector(array(*scaled)).alias("features"))

    # Try several seeds, since a single initialization can converge to a poor local optimum.
    models = [
        KMeans(k=profiles, seed=seed, tol=1e-3, predictionCol="profile").fit(points)
        for seed in range(_CLUSTERING_STARTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return stack(
        best_model.transform(points).select("phone", "profile"), incomplete_leads
    )
