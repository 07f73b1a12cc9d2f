"""Shared logistic regression classifier over hashed categorical features (``traits``).

Each feature is a string such as ``segment=PREMIUM``. Missing and unseen values are ordinary
features with little or no weight, and the model's size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    concat,
    element_at,
    floor,
    lit,
    log2,
)

from dialbook.operators.rows import stack
from dialbook.sources.releases import Publication
from dialbook.sources.workspace import new_folder, stage

_MAX_ITERATIONS = 60
_TOLERANCE = 1e-5


def traits(**values: Column | str | Sequence[Column | str]) -> Column:
    """Build an array of ``name=value`` features. A tuple of columns produces a feature cross."""

    def encode_feature(
        name: str, value: Column | str | Sequence[Column | str]
    ) -> Column:
        parts = value if isinstance(value, tuple) else (value,)
        string_cols = [
            (col(part) if isinstance(part, str) else part).cast("string")
            for part in parts
        ]
        return concat(lit(f"{name}="), array_join(array(*string_cols), "|", "?"))

    return array(*[encode_feature(name, value) for name, value in values.items()])


def log_bucket(amount: Column | str, buckets_per_doubling: float = 1) -> Column:
    """Return the log-scale bucket of ``amount``, or null if it is not positive."""
    return floor(log2(amount) * buckets_per_doubling)


def model_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the model's path under ``output``, falling back to a new workspace folder."""
    return f"{output or new_folder(spark, 'models')}/{name}"


@dataclass(frozen=True)
class Classifier:
    """A trained model and its labels, ordered by class index."""

    model: LogisticRegressionModel
    labels: list

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        labels: Sequence,
        path: str,
        num_features: int = 1 << 13,
        prior_weight: float = 10,
    ) -> Classifier:
        """Fit a model of ``label`` on ``traits``, publish it under ``path`` and reload it.

        Duplicate examples are aggregated into weighted rows, so iterations scan distinct rows only.
        Every label gets one featureless example, so the model can be fitted on little or no data.
        ``prior_weight`` sets the L2 regularization, shrinking rare features' weights towards zero.
        """
        spark = examples.sparkSession
        labels = list(labels)
        class_index = array_position(lit(labels), col("label")) - 1
        example_counts = examples.groupBy("traits", class_index.alias("class")).count()
        placeholders = spark.range(len(labels), numPartitions=1).select(
            col("id").alias("class"), array().alias("traits"), lit(1).alias("count")
        )
        training_set = stage(
            stack(example_counts.filter(col("class") >= 0), placeholders)
        )
        estimator = LogisticRegression(
            labelCol="class",
            weightCol="count",
            family="binomial" if len(labels) <= 2 else "multinomial",
            regParam=prior_weight / training_set.agg(F.sum("count")).first()[0],
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            probabilityCol="_chances",
            rawPredictionCol="",
            predictionCol="",
        )
        publication = Publication(spark, path)
        folder = publication.new_folder()
        estimator.fit(_hash_features(training_set, num_features)).save(folder)
        publication.publish(folder, {"labels": labels})
        # Reload the model: a freshly fitted one references its session, which cannot always be
        # serialized to executors.
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the latest model published under ``path``."""
        release = Publication(spark, path).current()
        if release is None:
            raise FileNotFoundError(f"no model has been saved in {path}")
        return cls(
            LogisticRegressionModel.load(release.path), release.details["labels"]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Predict class probabilities (``chances``) and a label (``likeliest``) from ``traits``."""
        scored = self.model.transform(_hash_features(df, self.model.numFeatures))
        scored = scored.select(
            *df.columns, vector_to_array("_chances").alias("chances")
        )
        max_position = array_position("chances", array_max("chances")).cast("int")
        return scored.withColumn(
            "likeliest", element_at(lit(self.labels), max_position)
        )

    def chance_of(self, label: object) -> Column:
        """Return the predicted probability of ``label`` from the ``chances`` column."""
        return col("chances")[self.labels.index(label)]


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    ).transform(df)
