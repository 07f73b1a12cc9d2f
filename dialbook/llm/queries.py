"""Queries that run the operators with production settings on a folder of corpus tables.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from dialbook.llm.corpus import read_table
from dialbook.llm.decontamination import find_contamination
from dialbook.llm.extraction import extract_main_text, fit_extraction_model
from dialbook.llm.licenses import scan_licenses
from dialbook.llm.line_dedup import dedup_lines
from dialbook.llm.near_dedup import near_duplicate_groups
from dialbook.llm.packing import tokenize_and_split, pack_pieces
from dialbook.llm.quality import fit_line_model, evaluate_quality
from dialbook.llm.sharding import assign_shards
from dialbook.llm.tokens import Vocabulary
from dialbook.llm.toxicity import SeverityModel, fit_severity_model, score_toxicity
from dialbook.llm.url_filter import apply_url_rules

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

URL_RULES = """
SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def page_texts(spark: SparkSession, folder: str, labelled: DataFrame) -> DataFrame:
    """Extract each page's main text with a model trained on ``labelled (html, text)`` pages."""
    pages = extract_main_text(
        read_table(spark, folder, "pages"), fit_extraction_model(labelled)
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition counts, content share and ``kept`` flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_line_model(docs, read_table(spark, folder, "labels"))
    return evaluate_quality(docs, model).drop("text", "content_lines")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap and a SHA-256 digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the runs of lines that already appear earlier in the corpus."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", col("group_id").alias("class_id"), "kept")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licence, if any, and all licence mentions."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is rejected as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, severity_model(spark, folder)).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard assignment, with the shard's depth and size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.sql(URL_RULES)).drop("url")


def severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Train a severity model with three toxic grades from the folder's binary toxicity labels."""
    grades = read_table(spark, folder, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return fit_severity_model(
        read_table(spark, folder, "documents"), grades, flagged_grades=3
    )


def packing_plan(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    vocabulary = Vocabulary.load(
        TOKENIZER_FILE, END_OF_DOCUMENT, True, tokenizer_folder
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunks = tokenize_and_split(docs, vocabulary)
    return pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
