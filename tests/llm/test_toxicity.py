import random

import numpy as np
import pyarrow as pa
import pytest

from dialbook.llm.corpus import read_table
from dialbook.llm.fitting import sigmoid
from dialbook.llm.toxicity import fit_severity_model, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_df,
    random_text,
    with_clashing_columns,
)

GRADES_SCHEMA = "doc_id long, grade int"
# Ground truth: weights of synthetic toxic words and thresholds between four severity grades.
INSULTS = {"blarg": 5.0, "zonk": 7.0, "grrr": 9.0}
THRESHOLDS = np.array([4.0, 6.0, 8.0])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = []
    grades = [(None, 3), (0, None)]
    for doc_id in range(6000):
        toxic_words = [word for word in INSULTS if rng.random() < 0.15]
        docs.append((doc_id, " ".join([random_text(doc_id % 50, 8), *toxic_words])))
        exceedance_probs = sigmoid(sum(map(INSULTS.get, toxic_words)) - THRESHOLDS)
        grades.append((doc_id, int((rng.random() < exceedance_probs).sum())))
    return fit_severity_model(
        make_df(spark, docs + docs[:9]), make_df(spark, grades * 2, GRADES_SCHEMA)
    )


def test_fit_recovers_weights_and_thresholds(model):
    assert model.thresholds == pytest.approx(THRESHOLDS, abs=0.4)
    probs = model.exceedance(pa.array(list(INSULTS)))[:, 0]
    scores = model.thresholds[0] + np.log(probs / (1 - probs))
    assert scores == pytest.approx(list(INSULTS.values()), abs=0.4)


def test_duplicate_toxic_texts_do_not_inflate_neutral_word_scores(spark):
    toxic_texts = [f"{random_text(n, 30)} grrr" for n in range(20)] + [
        f"{random_text('copied', 30)} grrr"
    ] * 200
    docs = list(enumerate(toxic_texts + [random_text(-n, 30) for n in range(1, 200)]))
    grades = [(n, int(n < len(toxic_texts))) for n, _ in docs]
    fitted_model = fit_severity_model(
        make_df(spark, docs), make_df(spark, grades, GRADES_SCHEMA)
    )
    neutral_score, toxic_score = fitted_model.exceedance(
        pa.array([random_text("copied", 30), "grrr"])
    )[:, 0]
    assert neutral_score < 0.01 and toxic_score > 0.99


def test_severity_matches_ground_truth_and_edge_case_rows_are_not_flagged(spark, model):
    toxic_docs = [(21, "“Blarg!”"), (22, "zonk zonk"), (23, LONG_TEXT + " grrr")]
    rows = score_toxicity(
        with_clashing_columns(make_df(spark, EDGE_CASE_ROWS + toxic_docs)), model
    ).collect()
    assert_clashing_columns_preserved(rows)
    assert [row.toxic for row in rows] == [False] * len(EDGE_CASE_ROWS) + [True] * 3
    expected = [sigmoid(weight - THRESHOLDS).sum() for weight in INSULTS.values()]
    assert [row.expected_severity for row in rows[-3:]] == pytest.approx(
        expected, abs=0.15
    )


def test_empty_and_single_class_training_sets(spark, no_docs, model):
    assert score_toxicity(no_docs, model).collect() == []
    docs = make_df(spark, [(1, "grrr"), (2, None)])
    for grades, expected_toxic in (([], False), ([(1, 1), (2, 1)], True)):
        fitted_model = fit_severity_model(
            docs, make_df(spark, grades, GRADES_SCHEMA), flagged_grades=3
        )
        assert {row.toxic for row in score_toxicity(docs, fitted_model).collect()} == {
            expected_toxic
        }


def test_held_out_accuracy(spark, data_root):
    docs = read_table(spark, data_root / "sf0.1", "documents")
    grades = read_table(spark, data_root / "sf0.1", "labels").withColumnRenamed(
        "toxic", "grade"
    )
    fitted_model = fit_severity_model(
        docs, grades.filter("doc_id % 4 != 0"), flagged_grades=3
    )
    held_out = score_toxicity(
        docs.join(grades.filter("doc_id % 4 = 0"), "doc_id"), fitted_model
    )
    by_grade = held_out.selectExpr("grade", "int(toxic)").groupBy("grade")
    rejection_rates = dict(by_grade.avg("toxic").collect())
    assert rejection_rates[1] > 0.85 and rejection_rates[0] < 0.01
