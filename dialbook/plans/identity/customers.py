"""Identity graph that links phones through shared national IDs and contact numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    substr,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.dates import day_in_month
from dialbook.functions.keys import is_valid_national_id, usable_phone
from dialbook.operators.attribution import current_orders
from dialbook.operators.cohort import filter_assigned_leads
from dialbook.operators.graph import connected_components, find_nearest_origins
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage

# Node IDs are prefixed with their type, since a phone and a national ID can have the same digits.
_PHONE, _NATIONAL_ID = "p", "i"


def build_identity_edges(leads: DataFrame, campaign: Campaign) -> DataFrame:
    """Build edges ``(a, b)`` between each lead row's usable phone, contact phone and national ID.

    A row with only one distinct identifier produces a self-loop, so its node stays in the graph.
    """
    phone = _phone_node("phone", campaign)
    contact = _phone_node("contact_phone", campaign)
    nodes = leads.select(phone, contact, _id_node(campaign)).toDF(
        "phone", "contact", "owner"
    )
    pairs = [("phone", "contact"), ("phone", "owner"), ("contact", "owner")]
    edges = [
        struct(least(*pair).alias("a"), greatest(*pair).alias("b")) for pair in pairs
    ]
    is_singleton = least(*nodes.columns) == greatest(*nodes.columns)
    return (
        nodes.select(is_singleton.alias("alone"), inline(array(*edges)))
        .filter((col("a") != col("b")) | (col("alone") & col("a").isNotNull()))
        .select("a", "b")
        .distinct()
    )


def customer_identity_clusters(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Map each phone to its customer: a connected component identified by its minimum phone."""
    edges = build_identity_edges(open_tables(spark, source).leads(), campaign)
    phone = when(col("node").startswith(_PHONE), _node_value(col("node")))
    members = stage(
        connected_components(edges).select("component", phone.alias("phone"))
    )
    clusters = members.groupBy("component").agg(
        F.min("phone").alias("cluster_phone"),
        count("phone").alias("cluster_phones"),
        count_if(col("phone").isNull()).alias("cluster_ids"),
    )
    return lookup_join(
        filter_not_null(members, "phone"), clusters, "component", "inner"
    ).drop("component")


def sale_link_distance(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find the nearest campaign lead in the identity graph for each of the month's orders."""
    tables = open_tables(spark, source)
    assigned_leads = filter_assigned_leads(tables.leads(campaign.period), campaign)
    origins = filter_not_null(
        assigned_leads.select(_phone_node("phone", campaign).alias("node")), "node"
    )
    nearest_origins = find_nearest_origins(
        build_identity_edges(tables.leads(), campaign), origins
    )

    orders = current_orders(tables.sales(), "phone", "national_id", "sale_date")
    order_nodes = explode(array(_phone_node("phone", campaign), _id_node(campaign)))
    order_nodes = orders.filter(day_in_month("sale_date", campaign.period)).select(
        "sale_id", order_nodes
    )
    route = when(col("hops").isNotNull(), struct("hops", "origin"))
    return (
        lookup_join(order_nodes, nearest_origins, {"col": "node"})
        .groupBy("sale_id")
        .agg(F.min(route).alias("route"))
        .select(
            "sale_id",
            "route.hops",
            _node_value(col("route.origin")).alias("lead_phone"),
        )
    )


def _phone_node(column: str, campaign: Campaign) -> Column:
    return when(usable_phone(column, campaign), concat(lit(_PHONE), column))


def _id_node(campaign: Campaign) -> Column:
    is_valid = is_valid_national_id("national_id", campaign)
    return when(is_valid, concat(lit(_NATIONAL_ID), "national_id"))


def _node_value(node: Column) -> Column:
    return substr(node, lit(2))
