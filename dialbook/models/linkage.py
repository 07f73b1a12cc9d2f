"""Link orders with no exact lead match to their most likely lead.

Uses Fellegi-Sunter probabilistic record linkage. Phone, national ID and name each agree at some
match level or differ. A level's weight compares its frequency among true matches (m-probability)
with its frequency by chance (u-probability). The m-probabilities are estimated from exact matches
and the u-probabilities from the lead lists.

Every level reduces to token equality, so leads are grouped by each combination of their tokens and
orders are equi-joined on those combinations. This finds the best match among all leads without
pairwise comparison, even with heavy skew such as a third of the leads sharing one name.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    create_map,
    exp,
    explode,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    log,
    ltrim,
    max_by,
    mode,
    nullif,
    regexp_replace,
    right,
    struct,
    trim,
    when,
    xxhash64,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.keys import repaired_phone, is_valid_national_id, usable_phone
from dialbook.functions.text import normalize_text_column
from dialbook.operators.attribution import current_orders
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null, stack
from dialbook.operators.typos import find_one_edit_pairs
from dialbook.sources.tables import Source, open_tables
from dialbook.sources.workspace import stage

# Match levels for each field, strongest first.
MATCH_LEVELS = {
    "phone": ("same_phone", "contact_phone"),
    "national_id": ("same_id", "mistyped_id"),
    "name": ("same_name", "mistyped_name", "same_opening", "same_ending"),
}
# Maps each fuzzy level (edit distance 1) to its field and the corresponding exact-match level.
_FUZZY_MATCH_LEVELS = {
    "mistyped_id": ("national_id", "same_id"),
    "mistyped_name": ("name", "same_name"),
}
DIFFERS, MISSING = "differs", "missing"
# Default width at which order forms truncate names, if it cannot be inferred from exact matches.
_USUAL_NAME_WIDTH = 16
# A lead explodes into up to 23 token combinations, so a whole leads file is too large for one task.
_LEADS_PER_TASK = 100_000


def sale_lead_record_linkage(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return one row per order with no exact phone or ID match, with its most likely lead, if any.

    ``evidence`` lists the match levels for phone, ID and name, and ``match_weight`` sums their
    log-likelihood ratios. ``probability`` assumes a 50% prior that the order belongs to some lead;
    ``linked`` is true when it is at least 0.5. Ties are broken by the latest lead.
    """
    tables = open_tables(spark, source)
    orders = current_orders(tables.sales(), "phone", "national_id", "customer_name")
    contact_phone = repaired_phone("contact_phone", campaign).alias("contact_phone")
    leads = _normalize_match_fields(tables.leads(), campaign, "lead_id", contact_phone)
    leads = stage(
        leads.groupBy(leads.columns[1:]).agg(F.max("lead_id").alias("lead_id"))
    )
    orders = _normalize_match_fields(orders, campaign, "sale_id")
    for field in ("phone", "national_id"):
        latest_lead = max_by(struct(*MATCH_LEVELS, "contact_phone"), "lead_id").alias(
            f"by_{field}"
        )
        orders = lookup_join(
            orders, leads.groupBy(f"exact_{field}").agg(latest_lead), f"exact_{field}"
        )
    orders = stage(orders)

    width, m_probs = estimate_match_parameters(orders)
    unmatched_orders = orders.filter(
        col("by_phone").isNull() & col("by_national_id").isNull()
    )
    chance_agreements, num_customers = _estimate_chance_agreements(leads, width)
    order_tokens = _build_weighted_tokens(
        unmatched_orders, leads, chance_agreements, width, m_probs, num_customers
    )
    best_matches = _find_best_lead_matches(order_tokens, leads, width)

    odds_against = exp(log(lit(num_customers)) - col("match_weight"))
    probability = coalesce(1 / (1 + odds_against), lit(0.0))
    return (
        unmatched_orders.select("sale_id")
        .join(best_matches, "sale_id", "left")
        .withColumns({"probability": probability, "linked": probability >= 0.5})
    )


def estimate_match_parameters(
    orders: DataFrame,
) -> tuple[int, dict[tuple[str, str], float]]:
    """Estimate the name truncation width and the m-probability of each field and match level.

    To avoid selection bias, each field is evaluated only on pairs matched by a different field.
    """
    by_phone = col("by_phone")
    by_id = col("by_national_id")
    name = col("name")
    lead_name = coalesce(by_id["name"], by_phone["name"])
    truncated = orders.filter(lead_name.startswith(name) & (lead_name != name))
    width = (
        truncated.agg(mode(length(name), deterministic=True)).first()[0]
        or _USUAL_NAME_WIDTH
    )

    phone = col("phone")
    national_id = col("national_id")
    conditions = {
        "same_phone": phone == by_id["phone"],
        "contact_phone": phone == by_id["contact_phone"],
        "same_id": national_id == by_phone["national_id"],
        "mistyped_id": levenshtein(national_id, by_phone["national_id"], 1) == 1,
        "same_name": name == lead_name,
        "mistyped_name": levenshtein(name, lead_name, 1) == 1,
        "same_opening": _opening(name, width) == _opening(lead_name, width),
        "same_ending": _name_suffix(name, width) == _name_suffix(lead_name, width),
    }
    level_cols = [
        coalesce(
            *[when(conditions[level], level) for level in levels],
            when(~conditions[levels[0]], DIFFERS),
        ).alias(field)
        for field, levels in MATCH_LEVELS.items()
    ]
    # Laplace smoothing: start every count at one so that no level has zero probability.
    level_counts = {
        field: Counter((*levels, DIFFERS)) for field, levels in MATCH_LEVELS.items()
    }
    for pattern in orders.select(*level_cols).groupBy(*MATCH_LEVELS).count().collect():
        for field in filter(pattern.asDict().get, MATCH_LEVELS):
            level_counts[field][pattern[field]] += pattern["count"]
    return width, {
        (field, level): count / counts.total()
        for field, counts in level_counts.items()
        for level, count in counts.items()
    }


def _normalize_match_fields(
    df: DataFrame, campaign: Campaign, *extra_cols: Column | str
) -> DataFrame:
    """Select the raw join keys (null if unusable) and the normalized phone, ID and name."""
    trimmed_id = trim("national_id")
    national_id = when(
        trimmed_id != campaign.filler_national_id, ltrim(trimmed_id, lit("0"))
    )
    name = trim(
        regexp_replace(normalize_text_column("customer_name"), r"[^\p{L}\p{N}]+", " ")
    )
    has_valid_id = is_valid_national_id("national_id", campaign)
    return df.select(
        *extra_cols,
        when(usable_phone("phone", campaign), col("phone")).alias("exact_phone"),
        when(has_valid_id, col("national_id")).alias("exact_national_id"),
        repaired_phone("phone", campaign).alias("phone"),
        nullif(national_id, lit("")).alias("national_id"),
        nullif(name, lit("")).alias("name"),
    )


def _opening(name: Column, width: int) -> Column:
    return trim(left(name, lit(width)))


def _name_suffix(name: Column, width: int) -> Column:
    return right(name, lit(width))


def _hash_token(level: str, value: Column) -> Column:
    return when(value.isNotNull(), xxhash64(lit(level), value))


def _exact_match_tokens(width: int, contact_phone: Column) -> dict[str, Column]:
    """Return the hashed token expression for each equality-based match level."""
    name = col("name")
    values = {
        "same_phone": col("phone"),
        "contact_phone": contact_phone,
        "same_id": col("national_id"),
        "same_name": name,
        "same_opening": _opening(name, width),
        "same_ending": _name_suffix(name, width),
    }
    return {level: _hash_token(level, value) for level, value in values.items()}


def _lead_tokens(width: int) -> dict[str, Column]:
    return _exact_match_tokens(width, nullif("contact_phone", "phone"))


def _level_map(values: dict[str, Column | float]) -> Column:
    return create_map(*[lit(part) for entry in values.items() for part in entry])


def _explode_tokens(tokens: dict[str, Column]) -> Column:
    return explode(_level_map(tokens)).alias("level", "token")


def _lookup_by_level(values: dict[str, float]) -> Column:
    """Look up the value for the row's ``level``."""
    return _level_map({MISSING: 0.0} | values)[col("level")]


def _estimate_chance_agreements(leads: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Estimate the chance matches per token (``rivals``) and the total number of customers.

    ``rivals`` is the number of other customers with the token, plus the smoothed fraction of tokens
    at that match level that are shared by multiple customers.
    """
    # Identify distinct customers by national ID, or by name when the token is the ID itself.
    customer_key = when(col("level") == "same_id", col("name")).otherwise(
        col("national_id")
    )
    tokens = stage(
        filter_not_null(
            leads.select("name", "national_id", _explode_tokens(_lead_tokens(width))),
            "token",
        )
        .groupBy("level", "token")
        .agg(greatest(count_distinct(customer_key) - 1, lit(0)).alias("others"))
    )
    level_stats = (
        tokens.groupBy("level").agg(F.count("*"), count_if(col("others") > 0)).collect()
    )
    base_rate = _lookup_by_level(
        {level: (shared + 1) / (total + 1) for level, total, shared in level_stats}
    )
    num_customers = max((total for _, total, _ in level_stats), default=1)
    return (
        tokens.select("token", (col("others") + base_rate).alias("rivals")),
        num_customers,
    )


def _build_weighted_tokens(
    orders: DataFrame,
    leads: DataFrame,
    chance_agreements: DataFrame,
    width: int,
    m_probs: dict[tuple[str, str], float],
    num_customers: int,
) -> DataFrame:
    """Collect the weighted tokens matching any lead per order and field, plus a no-match option."""

    def build_fuzzy_tokens(level: str, field: str, exact_level: str) -> DataFrame:
        lead_values = leads.select(col(field).alias("meant")).distinct()
        fuzzy_pairs = find_one_edit_pairs(orders.select(field).distinct(), lead_values)
        token = _explode_tokens({level: _hash_token(exact_level, col("meant"))})
        return lookup_join(orders, fuzzy_pairs, field, "inner").select(
            "sale_id", *MATCH_LEVELS, token
        )

    candidate_tokens = stack(
        orders.select(
            "sale_id",
            *MATCH_LEVELS,
            _explode_tokens(_exact_match_tokens(width, col("phone"))),
        ),
        *(
            build_fuzzy_tokens(level, *spec)
            for level, spec in _FUZZY_MATCH_LEVELS.items()
        ),
    )
    candidate_tokens = stage(filter_not_null(candidate_tokens, "token"))
    m_prob = _lookup_by_level({level: m_prob for (_, level), m_prob in m_probs.items()})
    weight = greatest(log(m_prob * num_customers / col("rivals")), lit(0.0))

    def collect_options(field: str) -> Column:
        weighted_token = struct("level", "token", weight.alias("weight"))
        is_missing = col(field).isNull()
        no_match = struct(
            when(is_missing, MISSING).otherwise(DIFFERS).alias("level"),
            lit(None).cast("long").alias("token"),
            when(is_missing, 0.0)
            .otherwise(log(lit(m_probs[field, DIFFERS])))
            .alias("weight"),
        )
        # The list stays small: a few tokens per order, plus one per fuzzy ID or name match.
        matches = collect_list(
            when(col("level").isin(*MATCH_LEVELS[field]), weighted_token)
        )
        return array_append(matches, no_match).alias(f"{field}_options")

    matched_tokens = lookup_join(candidate_tokens, chance_agreements, "token", "inner")
    return matched_tokens.groupBy("sale_id", *MATCH_LEVELS).agg(
        *map(collect_options, MATCH_LEVELS)
    )


def _find_best_lead_matches(
    order_tokens: DataFrame, leads: DataFrame, width: int
) -> DataFrame:
    """Return the lead with the highest-weight matching token combination for each order."""
    tokens = _lead_tokens(width)
    choice_cols = [f"{field}_choice" for field in MATCH_LEVELS]
    leads = leads.repartition(leads.count() // _LEADS_PER_TASK + 1)
    for (field, levels), choice in zip(MATCH_LEVELS.items(), choice_cols):
        field_tokens = array(
            *[tokens[level] for level in levels if level in tokens], lit(None)
        )
        leads = leads.withColumn(choice, explode(array_distinct(field_tokens)))
        order_tokens = order_tokens.withColumn(choice, explode(f"{field}_options"))

    lead_combinations = (
        leads.filter(coalesce(*choice_cols).isNotNull())
        .groupBy(xxhash64(*choice_cols).alias("combination"))
        .agg(F.max("lead_id").alias("lead_id"))
    )
    order_combinations = order_tokens.select(
        "sale_id",
        xxhash64(*[f"{choice}.token" for choice in choice_cols]).alias("combination"),
        sum(col(f"{choice}.weight") for choice in choice_cols).alias("match_weight"),
        concat_ws(",", *[f"{choice}.level" for choice in choice_cols]).alias(
            "evidence"
        ),
    )
    return (
        lookup_join(
            order_combinations, lead_combinations, "combination", "inner", exploded=True
        )
        .groupBy("sale_id")
        .agg(F.max(struct("match_weight", "lead_id", "evidence")).alias("best"))
        .select("sale_id", "best.lead_id", "best.evidence", "best.match_weight")
    )
