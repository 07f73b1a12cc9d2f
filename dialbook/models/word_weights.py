"""A naive Bayes text classifier, stored as a table so that it scales to any number of labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count,
    exp,
    explode,
    expm1,
    least,
    lit,
    log,
    log1p,
    md5,
    struct,
    to_json,
)

from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import stack
from dialbook.sources.stored import StoredTable
from dialbook.sources.workspace import stage

# Pseudo-count, in texts, for smoothing each label's word frequencies toward the overall ones.
_PRIOR_TEXTS = 10
# Sentinel token added to every text. It counts the texts and gives every label a row in the model.
_ANY_TEXT = ""


@dataclass(frozen=True)
class WordWeights:
    """A model with one ``(word, label, weight, prior, surprise)`` row per observed word and label.

    A label's odds for a text are the product of its ``prior``, ``exp(weight)`` for each of its
    words in the text, and its ``surprise`` factor for every in-vocabulary word of the text.
    """

    weights: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> WordWeights:
        """Learn ``label`` from the distinct words in ``traits``, and save the model at ``path``."""
        word_counts = stage(
            examples.select("label", _words()).groupBy("word", "label").count()
        )
        label_counts = word_counts.filter(col("word") == _ANY_TEXT).selectExpr(
            "label", "count AS texts"
        )
        num_texts = label_counts.agg(F.sum("texts")).first()[0] or 1
        frequencies = word_counts.groupBy("word").agg(
            (F.sum("count") / num_texts).alias("share")
        )
        weight = log1p(col("count") / (_PRIOR_TEXTS * col("share"))).alias("weight")
        words = lookup_join(
            word_counts.filter(col("word") != _ANY_TEXT), frequencies, "word"
        )
        weights = stack(
            words.select("word", "label", weight),
            label_counts.select(
                lit(_ANY_TEXT).alias("word"), "label", lit(0.0).alias("weight")
            ),
        )
        label_params = label_counts.select(
            "label",
            (col("texts") / num_texts).alias("prior"),
            (_PRIOR_TEXTS / (col("texts") + _PRIOR_TEXTS)).alias("surprise"),
        )
        model_table = StoredTable(examples.sparkSession, path)
        model_table.replace(
            lookup_join(weights, label_params, "label", like=word_counts)
        )
        return cls.load(examples.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordWeights:
        """Load the latest model saved under ``path``."""
        return cls(StoredTable(spark, path).read())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted label (``likeliest``) and its ``confidence`` to rows with ``traits``.

        Each distinct text is scored once against every label. For labels that share no word with
        the text, the odds depend only on its in-vocabulary word count, so they are summed once per
        distinct count. Ties are broken by the smallest label.
        """
        df = df.withColumn("_text", md5(to_json("traits")))
        words = df.select("_text", "traits").distinct().select("_text", _words())
        known_words = stage(
            lookup_join(words, self.weights.select("word").distinct(), "word", "semi")
        )
        text_sizes = stage(
            known_words.groupBy("_text").agg((count("*") - 1).alias("size"))
        )
        base_score = log("prior") + col("size") * log("surprise")
        label_params = self.weights.select("label", "prior", "surprise").distinct()
        scores_by_size = label_params.crossJoin(
            broadcast(text_sizes.select("size").distinct())
        )
        scores_by_size = scores_by_size.select(
            "size", _scored_label(base_score), base_score.alias("log_odds")
        )

        # The per-size sum includes every label's base odds, so matched words add only the residual.
        score = base_score + col("weight")
        residual = score + log(-expm1(-col("weight")))
        matched_scores = (
            lookup_join(
                known_words.filter(col("word") != _ANY_TEXT),
                self.weights,
                "word",
                "inner",
            )
            .groupBy("_text", "label", "prior", "surprise")
            .agg(F.sum("weight").alias("weight"))
            .join(text_sizes, "_text")
            .select("_text", _scored_label(score), residual.alias("log_odds"))
        )
        base_scores = lookup_join(
            text_sizes,
            stage(_aggregate_scores(scores_by_size, "size")),
            "size",
            "inner",
        ).drop("size")
        posterior = exp(-col("choice.cost") - F.round("log_odds", 9))
        predictions = _aggregate_scores(
            stage(stack(matched_scores, base_scores)), "_text"
        ).select(
            "_text",
            col("choice.label").alias("likeliest"),
            least(posterior, lit(1.0)).alias("confidence"),
        )
        return lookup_join(df, predictions, "_text").drop("_text")


def _scored_label(score: Column) -> Column:
    """Build a ``(cost, label)`` struct that sorts the most likely label first."""
    return struct(F.round(-score, 9).alias("cost"), "label").alias("choice")


def _aggregate_scores(scores: DataFrame, key: str) -> DataFrame:
    """Return each key's best ``choice`` and log total odds, via log-sum-exp to avoid underflow."""
    best_choices = scores.groupBy(key).agg(F.min("choice").alias("choice"))
    cost = col("choice.cost")
    return (
        scores.drop("choice")
        .join(best_choices, key)
        .groupBy(key, "choice")
        .agg((log(F.sum(exp(col("log_odds") + cost))) - cost).alias("log_odds"))
    )


def _words() -> Column:
    return explode(array_append("traits", _ANY_TEXT)).alias("word")
