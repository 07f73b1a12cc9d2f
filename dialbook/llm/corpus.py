"""Shared helpers for operators on document DataFrames ``(doc_id, text, ...)``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    size,
    transform,
    unhex,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null
from dialbook.sources.workspace import stage

# Approximate size of each chunk of texts passed to NumPy. A larger text gets its own chunk.
CHUNK_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20
# Maximum number of 64-bit words in the broadcast prefilter bitmap.
_PREFILTER_WORDS = 1 << 22


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(directory).rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Return a 16-byte key that identifies a document even if ``doc_id`` is null or duplicated.

    Rows with the same ``doc_id`` and ``text`` share a key. Null text is treated as empty.
    """
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat(doc_id, lit(":"), coalesce("text", lit("")))))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on its unique ``key`` column, adding the match as a struct (or null).

    Input rows are packed into a struct to avoid column name collisions. The lookup is broadcast
    only if it fits the session's size threshold; otherwise hot keys are salted.
    """
    lookup_struct = F.struct(
        *(column for column in lookup_df.columns if column != "key")
    )
    joined_df = lookup_join(
        df.select(F.struct("*").alias("row"), join_key.alias("key")),
        lookup_df.select("key", lookup_struct.alias("found")),
        "key",
    )
    return joined_df.select("row.*", col("found").alias(output_col))


def prefilter_by_key(
    docs_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches for the keys in ``keys_df``.

    Only possible matches need a join, so most texts avoid the shuffle. This uses a bounded,
    single-hash Bloom filter; billions of keys saturate it, which only adds false positives.
    """
    word_index = pmod(xxhash64("key"), lit(_PREFILTER_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(key), 58)))")
    bitmap_df = stage(keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")))
    keyed_df = docs_df.select(F.struct("*").alias("row"), document_key().alias("key"))
    joined_df = keyed_df.select("*", word_index).join(
        broadcast(bitmap_df), "word", "left"
    )
    is_set = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.where(is_set).select("row.*"), joined_df.where(~is_set).select(
        "row.*"
    )


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows, chosen by hashing ``key_col``."""
    return df.orderBy(xxhash64(key_col), key_col).limit(max_rows)


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the maximum label for up to ``max_rows`` documents.

    Labels are sampled before the join to bound the broadcast and shuffle only the sampled texts.
    """
    deduped_df = (
        filter_not_null(labels_df, "doc_id", label_col)
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
    )
    sample_df = broadcast(bounded_sample(deduped_df, "doc_id", max_rows))
    joined_df = docs_df.select("doc_id", "text").join(sample_df, "doc_id")
    return joined_df.groupBy("doc_id", label_col).agg(F.max("text").alias("text"))


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, about ``CHUNK_BYTES`` each. Nulls become empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    end_offsets = np.cumsum(sizes + 1, dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = CHUNK_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield texts[start:stop].fill_null("")
        start = stop


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 1 MiB, unless the session already sets a byte limit.

    Spark's default of 10,000 rows is tens of megabytes of documents. Each task holds several copies
    of a batch outside the JVM heap, where memory is unbounded and cannot spill.
    """
    if spark.conf.get(BATCH_SETTING, None):
        yield
        return
    spark.conf.set(BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def make_text_udf(
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]], schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that maps text to a struct. ``func`` must return one array per field.

    Invalid UTF-8 bytes are converted to the replacement character before ``func`` is called.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_chunk(texts: pa.Array) -> pa.Array:
        arrays = [
            (
                value.cast(field.type)
                if isinstance(value, pa.Array)
                else pa.array(value, field.type)
            )
            for value, field in zip(func(texts), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(process_chunk, chunk_texts(texts)), pa.struct(arrow_fields)
        ).combine_chunks()

    # Mark as nondeterministic so Catalyst does not evaluate it for both a filter and a projection.
    text_udf = arrow_udf(process_batch, schema).asNondeterministic()
    return lambda text_col: text_udf(make_valid_utf8(text_col))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def exclude_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by the sorted, disjoint spans ``[start, stop)``."""
    gap_starts = array_prepend(spans["stop"], 0)

    def concat_gaps(array: Column) -> Column:
        gap_stops = array_append(spans["start"], size(array))
        return flatten(
            zip_with(gap_starts, gap_stops, lambda a, b: F.slice(array, a + 1, b - a))
        )

    # Bind the array to a lambda argument so it is evaluated once rather than once per gap.
    return transform(F.array(items), concat_gaps)[0]
