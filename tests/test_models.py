"""Tests for the models on a holdout month and on adversarial inputs."""

import random
from datetime import date, datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, when

from dialbook import DEFAULT_CAMPAIGN, models, plans
from dialbook.models.calls import comment_features, contact_examples
from dialbook.models.classifier import Classifier, traits
from dialbook.models.word_weights import WordWeights
from dialbook.sources.schemas import SCHEMAS
from dialbook.sources.tables import Tables
from dialbook.sql import prepend_ctes, build_query
from tests.exact_transport import solve_optimal_transport
from tests.support import assert_same_rows, database, make_source_df, sources

PLAN_FAMILY_SQL = "if(regexp_full_match(plan, '(5116|5143)(_F)?'), plan[:4], 'other')"
# Reference queries for the expected values of each model's non-prediction columns.
EXPECTED_ROWS_SQL = {
    "lead_conversion_scores": """-- uses: cohort_phones, month_sales
        SELECT phone, EXISTS (FROM month_sales s WHERE s.phone = c.phone) AS bought
        FROM cohort_phones c""",
    "contact_probability_model": """
        SELECT DISTINCT call_id, contacted IS NOT DISTINCT FROM 1 AS answered FROM calls
        WHERE phone <> '0000000000' AND strftime(call_ts, '%Y%m') = '202607'""",
    "plan_family_recommendation": f"""-- uses: current_orders
        SELECT sale_id, {PLAN_FAMILY_SQL} AS actual_family FROM current_orders SEMI JOIN leads USING (phone)
        WHERE phone <> '0000000000' AND strftime(sale_date, '%Y%m') = '202607'""",
    "comment_status_classifier": """
        SELECT DISTINCT call_id, status FROM dialer_log WHERE regexp_matches(comments, '[^ ]')
        AND (status IS NULL OR call_ts IS NULL OR call_ts >= '2026-07-01')""",
    "lead_segments": "-- uses: cohort_phones\nSELECT phone FROM cohort_phones",
    "lead_agent_assignment": "-- uses: next_dial_list\nSELECT phone FROM next_dial_list",
    "sale_lead_record_linkage": """-- uses: current_orders
        SELECT sale_id FROM current_orders
        ANTI JOIN (FROM leads WHERE regexp_full_match(phone, '[0-9]{10}') AND phone > '0000000000')
            USING (phone)
        ANTI JOIN (FROM leads WHERE national_id NOT IN ('', '9999999999')) USING (national_id)""",
    "daily_sales_forecast": f"""-- uses: current_orders
        SELECT plan_family, sale_date, count(sale_id) AS actual
        FROM (SELECT unnest(['5116', '5143', 'other']) AS plan_family,
                     DATE '2026-07-25' + range::INT AS sale_date FROM range(7))
        LEFT JOIN (SELECT *, {PLAN_FAMILY_SQL} AS plan_family FROM current_orders)
            USING (plan_family, sale_date)
        GROUP BY ALL""",
}
PROBABILITY_COLUMNS = {"score", "probability", "confidence"}
NON_NULL_COLUMNS = PROBABILITY_COLUMNS | {
    "suggested_status",
    "recommended_family",
    "forecast",
    "linked",
}


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def run_and_validate_model(spark, name, folder, **options):
    """Run a model, validate its rows and value ranges, and return a pandas DataFrame."""
    result_df = getattr(models, name)(spark, folder, **options)
    arrow_table = result_df.toArrow()
    expected = database(folder).sql(prepend_ctes(EXPECTED_ROWS_SQL[name]))
    actual = [
        tuple(row.values()) for row in arrow_table.select(expected.columns).to_pylist()
    ]
    assert_same_rows(actual, expected.fetchall())
    pdf = arrow_table.to_pandas()
    assert all(pdf[column].notna().all() for column in NON_NULL_COLUMNS & set(pdf))
    assert all(
        pdf[column].between(0, 1).all() for column in PROBABILITY_COLUMNS & set(pdf)
    )
    return pdf


def roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


@pytest.mark.parametrize("name", models.__all__)
@pytest.mark.parametrize("tables", ["messy_folder", "empty_folder"])
def test_models_handle_messy_and_empty_tables(spark, request, name, tables):
    run_and_validate_model(spark, name, request.getfixturevalue(tables))


def test_conversion_scores_rank_buyers_higher(spark, large):
    scores = run_and_validate_model(spark, "lead_conversion_scores", large)
    assert roc_auc(scores.score, scores.bought) > 0.64


def test_contact_probabilities_meet_auc_and_calibration_thresholds(spark, large):
    calls = run_and_validate_model(spark, "contact_probability_model", large)
    assert roc_auc(calls.probability, calls.answered) > 0.64
    assert calls.probability.mean() == pytest.approx(calls.answered.mean(), abs=0.03)


def test_recommendations_beat_majority_class_baseline(spark, large):
    orders = run_and_validate_model(spark, "plan_family_recommendation", large)
    baseline = orders.actual_family.value_counts(normalize=True).max()
    assert (orders.actual_family == orders.recommended_family).mean() > baseline + 0.08


def test_comment_classifier_is_accurate_and_saved_model_scores_new_comments(
    spark, large, tmp_path
):
    calls = run_and_validate_model(
        spark, "comment_status_classifier", large, output=str(tmp_path)
    )
    labeled = calls.dropna(subset="status")
    assert (labeled.status == labeled.suggested_status).mean() > 0.55

    # Synthetic comments; in the last one, the predictive tokens follow a long run of noise.
    comments = [
        ("la red no llega",),
        ("LA RED NO LLEGA",),
        ("qqq " * 5000 + "la red no llega",),
    ]
    features_df = spark.createDataFrame(comments, "comments string").withColumn(
        "traits", comment_features()
    )
    predictions = (
        WordWeights.load(spark, tmp_path / "comment_status")
        .predict(features_df)
        .collect()
    )
    assert {row.likeliest for row in predictions} == {"N13"}


def test_comment_classifier_predicts_rarest_of_many_classes(spark):
    """Use synthetic comments in which each status has a unique token."""

    def make_call(call_id, status, month):
        token = "".join(chr(ord("a") + int(digit)) for digit in str(status))
        fields = {
            "comments": f"cliente dice {token}",
            "call_ts": datetime(2026, month, 1),
        }
        return fields | {"call_id": call_id, "status": str(status)}

    train_calls = [make_call(n, 1 + n % 299, 6) for n in range(3000)] + [
        make_call(-1, 0, 6)
    ]
    unseen_token_call = make_call(-2, 1, 7) | {"comments": "zzz", "status": None}
    calls = (
        train_calls
        + [make_call(5000 + status, status, 7) for status in range(300)]
        + [unseen_token_call]
    )
    rows = models.comment_status_classifier(
        spark, sources(spark, dialer_log=calls)
    ).collect()
    assert len(rows) == 301 and all(
        row.suggested_status == (row.status or "1") for row in rows
    )


def test_segments_have_low_within_cluster_variance(spark, large):
    lead_attributes = database(large).sql(build_query("recent_assignments")).df()
    leads = run_and_validate_model(spark, "lead_segments", large).merge(lead_attributes)
    features = leads[["tenure_months", "monthly_fee", "data_mb"]].astype(float)
    is_complete = (features > 0).all(axis=1)
    assert (leads.profile.notna() == is_complete).all()

    points = np.log(features[is_complete])
    cluster_ids = leads.profile[is_complete].astype(int).to_numpy()
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(cluster_ids).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        sq_distances[np.arange(len(points)), cluster_ids].sum()
        < 0.35 * (points**2).sum().sum()
    )
    assert (sq_distances.argmin(axis=1) == cluster_ids).mean() > 0.95


def test_forecast_error_is_below_30_percent(spark, large):
    daily = run_and_validate_model(spark, "daily_sales_forecast", large)
    assert (daily.forecast - daily.actual).abs().sum() < 0.3 * daily.actual.sum()


def test_high_volume_forecast_is_within_20_percent_and_uses_april_history(spark):
    rng, orders = np.random.default_rng(1), []
    for day in (date(2026, 4, 1) + timedelta(n) for n in range(122)):
        mean_orders = (1.2, 1.1, 1, 1, 0.9, 0.6, 0.1)[day.weekday()] * (
            500 + 60 * day.month
        )
        num_orders = rng.poisson(mean_orders * rng.uniform(0.9, 1.1))
        for plan in rng.choice(
            ["5116", "5143", "999"], num_orders, p=[0.5, 0.3, 0.2]
        ).tolist():
            order = {"sale_id": len(orders), "sale_date": day, "plan": plan}
            orders.append(order | {"loaded_at": datetime(2026, 8, 1)})
    sales_df = make_source_df(spark, "raw_sales", orders)
    daily, daily_without_april = (
        models.daily_sales_forecast(spark, {"raw_sales": df}).toPandas()
        for df in (sales_df, sales_df.where("month(sale_date) > 4"))
    )
    assert daily.actual.sum() >= 5000
    assert (daily.forecast - daily.actual).abs().sum() <= 0.2 * daily.actual.sum()
    assert daily.forecast.max() != pytest.approx(daily_without_april.forecast.max())


@pytest.mark.parametrize(
    "name, predicted, hidden_from",
    [
        ("lead_conversion_scores", ["phone", "score"], date(2026, 7, 1)),
        (
            "daily_sales_forecast",
            ["plan_family", "sale_date", "forecast"],
            date(2026, 7, 25),
        ),
        (
            "plan_family_recommendation",
            ["sale_id", "recommended_family"],
            date(2026, 7, 1),
        ),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, messy_folder, name, predicted, hidden_from
):
    frames = {table: Tables(spark, messy_folder).read(table) for table in SCHEMAS}
    column = "phone" if name == "lead_conversion_scores" else "plan"
    perturbed_col = when(col("sale_date") >= hidden_from, "5143").otherwise(col(column))
    perturbed_frames = frames | {
        "raw_sales": frames["raw_sales"].withColumn(column, perturbed_col)
    }
    baseline_df, perturbed_df = (
        getattr(models, name)(spark, tables) for tables in (frames, perturbed_frames)
    )
    assert_same_rows(baseline_df.select(predicted), perturbed_df.select(predicted))


def test_call_features_use_only_strictly_earlier_calls(spark):
    def build_features(**outcome):
        defaults = {"phone": "3000000001", "status": "X1", "contacted": 0}
        day_by_call_id = {1: 1, 2: 2, 3: 2, 4: 3}
        calls = [
            defaults
            | {"call_id": n, "call_ts": datetime(2026, 7, day)}
            | (outcome if n > 1 else {})
            for n, day in day_by_call_id.items()
        ]
        examples_df = contact_examples(
            make_source_df(spark, "calls", calls),
            make_source_df(spark, "leads", []),
            DEFAULT_CAMPAIGN,
        )
        return [row.traits for row in examples_df.orderBy("call_id").collect()]

    unanswered = build_features()
    answered = build_features(status="V1", contacted=1)
    assert unanswered[:3] == answered[:3] and unanswered[3] != answered[3]


def test_classifier_trains_on_single_class_in_session_with_observed_metrics(
    spark, tmp_path
):
    train_df = spark.range(50).select(
        traits(kind="id").alias("traits"), lit(True).alias("label")
    )
    train_df.observe(Observation(), count("*")).collect()
    classifier = Classifier.train(train_df, [False, True], str(tmp_path))
    assert (
        0.5
        < classifier.predict(train_df).select(classifier.chance_of(True)).first()[0]
        < 1
    )


@pytest.mark.parametrize("seed", range(12))
def test_optimal_transport_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 9, (4, 3))
    capacity = rng.integers(0, 3, 4)
    supply = rng.integers(1, 3, 3)
    flow = solve_optimal_transport(values / 10, capacity, supply)
    assert (flow >= 0).all() and flow.sum() == min(capacity.sum(), supply.sum())
    assert (flow.sum(axis=1) <= capacity).all() and (flow.sum(axis=0) <= supply).all()

    pair_values = values.repeat(capacity, axis=0).repeat(supply, axis=1)
    pair_values = (
        pair_values if len(pair_values) < pair_values.shape[1] else pair_values.T
    )
    assignments = np.array(
        list(permutations(range(pair_values.shape[1]), len(pair_values))), int
    )
    assert (flow * values).sum() == pair_values[
        np.arange(len(pair_values)), assignments
    ].sum(axis=1).max()


SEAT_VALUES_SQL = """
WITH segments AS (
    SELECT phone, coalesce(arg_max_null(segment, lead_id), 'none') AS segment
    FROM leads GROUP BY phone
), trials AS (
    SELECT *, EXISTS (FROM raw_sales s WHERE s.phone = d.phone AND s.agent_id = d.agent_id)::INT
           AS won
    FROM (SELECT DISTINCT agent_id, phone FROM dialer_log WHERE agent_id IS NOT NULL) d
    JOIN segments USING (phone)
), agents AS (
    SELECT agent_id, sum(lead_capacity)::BIGINT AS capacity
    FROM (SELECT DISTINCT * FROM agent_shifts)
    WHERE agent_id IS NOT NULL AND lead_capacity > 0
      AND starts_at::DATE - DATE '2026-07-31' BETWEEN 1 AND $days
    GROUP BY agent_id
), rates AS (
    SELECT segment, coalesce(avg(won), 0) AS rate
    FROM (SELECT DISTINCT segment FROM segments) LEFT JOIN trials USING (segment) GROUP BY segment
)
SELECT agent_id, capacity, segment, (coalesce(sum(won), 0) + 20 * rate) / (count(won) + 20) AS value
FROM agents CROSS JOIN rates LEFT JOIN trials USING (agent_id, segment)
GROUP BY agent_id, capacity, segment, rate
"""


@pytest.mark.parametrize("days", [4, 1])
def test_assignment_respects_capacity_and_is_optimal(spark, large, days):
    leads = run_and_validate_model(spark, "lead_agent_assignment", large, days=days)
    leads = leads.fillna({"segment": "none"})
    agent_segments = database(large).execute(SEAT_VALUES_SQL, {"days": days}).df()
    capacity = agent_segments.groupby("agent_id").capacity.max()
    supply = leads.segment.value_counts()
    assignments = leads.dropna(subset="agent_id").merge(agent_segments, how="left")
    assert len(assignments) == min(capacity.sum(), len(leads))
    assert assignments.expected_sales.to_numpy() == pytest.approx(
        assignments.value.to_numpy()
    )
    assert (
        assignments.groupby("agent_id").phone.transform("size") <= assignments.capacity
    ).all()

    values = agent_segments.pivot(index="agent_id", columns="segment", values="value")
    values = values[supply.index].to_numpy()
    optimum = (
        values * solve_optimal_transport(values, capacity.to_numpy(), supply.to_numpy())
    ).sum()
    assert assignments.value.sum() >= optimum - 1e-6


def test_top_agent_in_large_roster_is_assigned_entire_segment(spark):
    """Use a synthetic roster: agent 0 has a third of the capacity and sells best in segment A."""
    phones = [str(3_000_000_000 + n) for n in range(7500)]
    lead_defaults = {
        "period": DEFAULT_CAMPAIGN.period,
        "campaign": DEFAULT_CAMPAIGN.lead_campaign,
    }
    leads = [
        lead_defaults
        | {"lead_id": n, "phone": phone, "segment": "A" if n < 1875 else "B"}
        for n, phone in enumerate(phones)
    ]
    shift_defaults = {"starts_at": datetime(2026, 8, 1, 8)}
    shifts = [
        shift_defaults
        | {"shift_id": n, "agent_id": n, "lead_capacity": 1 if n else 2500}
        for n in range(5001)
    ]
    # Both segments convert at 10%. Agent 0's smoothed rate in A is 30%; agent -1 has no shifts.
    calls, orders = [], []
    for agent_id, start, trials, conversions in [
        (0, 0, 20, 10),
        (-1, 20, 80, 0),
        (-1, 2000, 100, 10),
    ]:
        pairs = {
            n: {"agent_id": agent_id, "phone": phones[n]}
            for n in range(start, start + trials)
        }
        calls += [
            pairs[n] | {"call_id": n, "call_ts": datetime(2025, 1, 1)} for n in pairs
        ]
        orders += [
            pairs[n] | {"sale_id": n, "sale_date": date(2025, 1, 1)} for n in pairs
        ][:conversions]
    frames = sources(
        spark, leads=leads, agent_shifts=shifts, dialer_log=calls, raw_sales=orders
    )
    assignments = models.lead_agent_assignment(spark, frames).toPandas()
    assert sorted(assignments.phone) == phones
    assert (
        assignments.agent_id.value_counts().sort_index().tolist() == [2500] + [1] * 5000
    )
    assert assignments.expected_sales.sum() == pytest.approx(1875 * 0.3 + 5625 * 0.1)


def test_anomaly_scores_flag_agents_gaming_metrics(spark):
    """Use synthetic agents: 0 pads call durations, 1 logs sales without orders, 2 rushes calls."""
    rng, calls, orders = random.Random(4), [], []
    for call_id in range(12_000):
        agent_id, duration, is_sale = (
            call_id % 20,
            int(rng.uniform(20, 340)),
            rng.random() < 0.1,
        )
        if agent_id == 0 and 150 <= duration < 180:
            duration = 183
        if agent_id == 2 and rng.random() < 0.3:
            duration = 8
        phone = str(3_000_000_000 + call_id)
        call_ts = datetime(2026, 7, 1 + call_id % 23, 9)
        call = {
            "call_id": call_id,
            "agent_id": agent_id,
            "phone": phone,
            "call_ts": call_ts,
        }
        calls.append(
            call | {"duration_sec": duration, "status": "V" if is_sale else "N"}
        )
        if is_sale and rng.random() < (0.2 if agent_id == 1 else 0.85):
            sale_date = call_ts.date() + timedelta(2)
            orders.append({"sale_id": call_id, "phone": phone, "sale_date": sale_date})
    calls.append({"call_id": -1, "agent_id": 99, "call_ts": datetime(2026, 7, 1)})
    dispositions = [
        {"status": status, "disposition": text, "contact_type": "CONTACTOS EFECTIVOS"}
        for status, text in (("V", "VENTA"), ("N", "NO VENTA"))
    ]
    frames = sources(
        spark,
        dialer_log=calls + calls[:500],
        raw_sales=orders,
        dispositions=dispositions,
    )
    agents = {
        row.agent_id: row for row in plans.agent_anomaly_scores(spark, frames).collect()
    }
    flagged = {
        agent_id: row.main_signal for agent_id, row in agents.items() if row.flagged
    }
    assert flagged == {0: "stretched", 1: "unconfirmed", 2: "rushed"}
    assert len(agents) == 21 and agents[99].anomaly_score == 0


def test_record_linkage_matches_corrupted_orders_but_not_unrelated_ones(spark):
    """Use synthetic customers with corrupted orders. A third share a placeholder name."""
    rng = random.Random(6)

    def make_customer():
        name_parts = ["".join(rng.choices("abcdeilmnorstú", k=8)) for _ in range(3)]
        return {
            "phone": str(rng.randrange(3 * 10**9, 4 * 10**9)),
            "national_id": str(rng.randrange(10**9, 9 * 10**9)),
            "customer_name": rng.choice([" ".join(name_parts)] * 2 + ["Sin Nombre"]),
        }

    def corrupt_fields(lead, fields):
        phone = lead["phone"]
        national_id = lead["national_id"]
        name = lead["customer_name"]
        variants = {
            "phone": ["+57 " + phone, None, make_customer()["phone"]],
            "national_id": [
                "00" + national_id,
                national_id + " ",
                national_id[:4] + national_id[5:],
                national_id + "1",
            ],
            "customer_name": [name.upper(), name[:14], name[:-1] + "z", "x" + name[1:]],
        }
        pos = rng.randrange(len(name))
        variants["customer_name"] += [
            name[:pos] + typo + name[pos + 1 :] for typo in ("", "q", "w")
        ]
        return lead | {field: rng.choice(variants[field]) for field in fields}

    leads = [make_customer() | {"lead_id": n} for n in range(3000)]
    exact_matches = [
        corrupt_fields(lead, rng.sample(sorted(make_customer()), 1))
        for lead in leads[:600]
    ]
    fuzzy_matches = [corrupt_fields(lead, make_customer()) for lead in leads[600:900]]
    indexed_orders = enumerate(
        exact_matches + fuzzy_matches + [make_customer() for _ in range(300)]
    )
    orders = [
        order | {"sale_id": n, "loaded_at": datetime(2026, 7, 1)}
        for n, order in indexed_orders
    ]
    result_df = models.sale_lead_record_linkage(
        spark, sources(spark, leads=leads, raw_sales=orders)
    )
    links = {row.sale_id: row.lead_id for row in result_df.collect() if row.linked}
    true_positives = sum(sale_id == lead_id for sale_id, lead_id in links.items())
    assert (
        result_df.count() == 600
        and true_positives >= 0.95 * len(fuzzy_matches)
        and true_positives >= 0.99 * len(links)
    )
    assert result_df.where(
        "linked AND evidence LIKE '%mistyped_name'"
    ).count() > 0.5 * len(fuzzy_matches)
