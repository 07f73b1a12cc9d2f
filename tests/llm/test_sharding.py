import random

from pyspark.sql.functions import xxhash64

from dialbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)
from tests.support import LARGE_INPUT_CONF, assert_same_rows, settings


def split_shards_recursively(rows, max_bytes, shard_id=1, depth=0):
    shard_bytes = sum(len((row.text or "").encode()) for row in rows)
    if shard_bytes <= max_bytes or len({row.bits for row in rows}) == 1:
        return [(row.doc_id, shard_id, depth, shard_bytes, len(rows)) for row in rows]
    return [
        assignment
        for bit in (0, 1)
        for assignment in split_shards_recursively(
            [row for row in rows if row.bits >> 63 - depth & 1 == bit],
            max_bytes,
            2 * shard_id + bit,
            depth + 1,
        )
    ]


def test_shard_assignments_match_recursive_hash_prefix_split(spark):
    rng = random.Random(1)
    rows = [(n, "é" * rng.choice([5, 50, 400])) for n in range(10, 300)]
    rows += [(n, "copy " * 20) for n in range(300, 450)] + EDGE_CASE_ROWS
    docs = make_df(spark, rows).withColumn("bits", xxhash64("doc_id", "text"))
    with settings(spark, LARGE_INPUT_CONF):
        sharded_rows = assign_shards(
            with_clashing_columns(docs), max_bytes=1500
        ).collect()
    assert_clashing_columns_preserved(sharded_rows)
    expected = split_shards_recursively(sharded_rows, 1500)
    assert_same_rows([(row.doc_id, *row[-4:]) for row in sharded_rows], expected)
    assert len(sharded_rows) == len(rows)
    assert [row.doc_id for row in sharded_rows if row.shard_bytes > 1500] == [5]


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    rows = [(n, "x" * 100) for n in range(100)]
    shards = write_shards(
        make_df(spark, rows), str(tmp_path / "out"), max_bytes=2000
    ).collect()
    partition_dirs = [
        file.parent.name for file in (tmp_path / "out").glob("*/*.parquet")
    ]
    assert sorted(partition_dirs) == sorted(
        f"shard_id={shard.shard_id}" for shard in shards
    )
    assert all(shard.shard_bytes <= 2000 for shard in shards)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")).drop("shard_id"), rows)


def test_empty_input(no_docs):
    assert assign_shards(no_docs).collect() == []
