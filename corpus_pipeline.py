"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing
the label and benchmark tables. Every stage except the last preserves its input columns.
See each operator's docstring for edge-case handling. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from dialbook.llm.corpus import read_table
from dialbook.llm.decontamination import find_contamination, remove_documents
from dialbook.llm.line_dedup import dedup_lines
from dialbook.llm.near_dedup import drop_near_duplicates
from dialbook.llm.queries import packing_plan, severity_model
from dialbook.llm.toxicity import score_toxicity
from dialbook.sources.workspace import stage


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    scored_df = score_toxicity(
        _pack_passthrough_columns(docs), severity_model(spark, sf_dir)
    )
    return _unpack_passthrough_columns(scored_df.filter(~col("toxic")), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and recompute ``n_chars``.

    Documents that become blank are dropped; those that were already null or blank are kept.
    """
    is_modified = col("n_removed") > 0
    deduped_df = dedup_lines(_pack_passthrough_columns(docs)).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("rest.n_chars"))
        deduped_df = deduped_df.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _unpack_passthrough_columns(deduped_df, docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null texts are kept."""
    return remove_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of up to 4,096. A null text yields only the end token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator's inputs and nest other columns in a struct to avoid name collisions."""
    passthrough = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", passthrough.alias("rest"))


def _unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    columns = {name: col("rest")[name].alias(name) for name in docs.columns}
    return packed_df.select(*(columns | {"text": col("text")}).values())
