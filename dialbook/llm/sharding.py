"""Partition documents into size-bounded shards using extendible hashing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from dialbook.llm.corpus import (
    left_join_as_struct,
    unique_column_name,
    with_struct_fields,
)
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null, stack
from dialbook.sources.workspace import stage, staged

SHARD_BYTES = 64 << 20

_HASH_BITS = 62
# Extra hash bits used by the first directory page, beyond what evenly filled shards would need.
_SPARE_BITS = 2
_BITS_PER_PAGE = 8


@dataclass(frozen=True)
class ShardDirectory:
    """A paged mapping from hash prefixes to shards. Each page is a ``(depth in bits, slots)`` pair.

    A bucket id is its hash prefix with a leading 1 bit, so the root is 1 and bucket ``n`` splits
    into ``2n`` and ``2n + 1``. Multiple slots can map to the same shard. A slot whose bucket is
    still oversized is resolved on the next page, so local skew does not double the whole directory.
    """

    pages: list[tuple[int, DataFrame]]

    @classmethod
    def build(cls, docs: DataFrame, max_bytes: int = SHARD_BYTES) -> ShardDirectory:
        """Repeatedly split buckets with more than ``max_bytes`` of text on their next hash bit."""
        sizes = docs.select(_row_hash().alias("hash"), _text_bytes().alias("bytes"))
        with staged(sizes) as pending:
            total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
            min_depth, depth = 0, min(
                (total_bytes // max_bytes).bit_length() + _SPARE_BITS, _HASH_BITS
            )
            pages = []
            while True:
                slots = stage(
                    _assign_slots_to_buckets(pending, min_depth, depth, max_bytes)
                )
                pages.append((depth, filter_not_null(slots, "shard_id")))
                overflow_keys = slots.filter("shard_id IS NULL").select("key")
                if overflow_keys.isEmpty():
                    return cls(pages)
                keyed = pending.withColumn("key", _bucket_at_depth(col("hash"), depth))
                pending = stage(
                    lookup_join(keyed, overflow_keys, "key", "semi").drop("key")
                )
                min_depth, depth = depth + 1, min(depth + _BITS_PER_PAGE, _HASH_BITS)

    def shards(self) -> DataFrame:
        """Return ``(shard_id, shard_depth, shard_bytes, shard_rows)`` for each non-empty shard."""
        return stack(*(slots for _, slots in self.pages)).drop("key").distinct()

    def locate(self, docs: DataFrame) -> DataFrame:
        """Add the columns of :meth:`shards` to the rows that the directory was built from."""
        hash_col = unique_column_name(docs, "_hash")
        df = docs.withColumn(hash_col, _row_hash())
        slot_cols = []
        for depth, slots in self.pages:
            slot_cols.append(unique_column_name(df, "_slot"))
            df = left_join_as_struct(
                df, _bucket_at_depth(col(hash_col), depth), slots, slot_cols[-1]
            )
        return with_struct_fields(df, coalesce(*slot_cols)).drop(hash_col, *slot_cols)


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard_id``, ``shard_depth``, ``shard_bytes`` and ``shard_rows`` to every row.

    A shard holds at most ``max_bytes`` of UTF-8 text. When documents are added, only the shards
    that overflow are split. The hash covers ``doc_id`` and ``text``, so large sources, duplicate
    texts and rows with a null ``doc_id`` are all distributed evenly. A shard exceeds the limit only
    if it holds a single document that is too long or has too many duplicate rows.

    Null text counts as zero bytes. Other columns are preserved unless their names collide with an
    output column. Empty input produces no rows.
    """
    return ShardDirectory.build(docs, max_bytes).locate(docs)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard to the new folder ``path`` and return the shard metadata."""
    directory = ShardDirectory.build(docs, max_bytes)
    sharded = directory.locate(docs).drop("shard_depth", "shard_bytes", "shard_rows")
    sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    return directory.shards()


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _row_hash() -> Column:
    """Hash a row to its bucket id at the maximum depth."""
    return (
        shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _HASH_BITS) + 2**_HASH_BITS
    )


def _bucket_at_depth(row_hash: Column, depth: int) -> Column:
    return shiftright(row_hash, _HASH_BITS - depth)


def _assign_slots_to_buckets(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each occupied ``depth``-bit prefix to its shallowest bucket that needs no further split.

    Only buckets at ``min_depth`` or deeper are considered.
    """
    aggregates = [
        F.sum("shard_bytes").alias("shard_bytes"),
        F.sum("shard_rows").alias("shard_rows"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
    candidates = (
        sizes.selectExpr(
            "bytes shard_bytes", "1 shard_rows", "hash least", "hash greatest"
        )
        .groupBy(_bucket_at_depth(col("least"), depth).alias("key"))
        .agg(*aggregates)
        .withColumn("shard_depth", explode(sequence(lit(min_depth), lit(depth))))
        .withColumn("shard_id", expr(f"shiftright(key, {depth} - shard_depth)"))
    )
    buckets = candidates.groupBy("shard_id", "shard_depth").agg(*aggregates)
    eligible = buckets.filter(
        (col("shard_bytes") <= max_bytes) | expr("least = greatest")
    )
    shard = struct("shard_id", "shard_depth", "shard_bytes", "shard_rows")
    return (
        lookup_join(candidates.select("key", "shard_id"), eligible, "shard_id")
        .groupBy("key")
        .agg(F.min(when(col("shard_depth").isNotNull(), shard)).alias("shard"))
        .select("key", "shard.*")
    )
