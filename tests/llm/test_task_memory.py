import mmap
import random
import string
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dialbook.llm import corpus
from dialbook.llm.packing import pack_pieces
from dialbook.llm.queries import TOKENIZER_FILE
from dialbook.llm.tokens import Vocabulary

MEGABYTE = 1 << 20


def resident_bytes_during(tasks):
    vocabulary = Vocabulary.load(TOKENIZER_FILE, end_id=2, by_word=True)
    rng = random.Random(3)
    words = ("".join(rng.choices(string.ascii_lowercase, k=16)) for _ in range(10_000))
    texts = pa.array([" ".join(words)])
    rss_samples = []
    for _ in range(tasks):
        encode = vocabulary.encoder()
        encode(texts)
        rss_samples.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        )
        del encode
    return rss_samples


def test_worker_does_not_leak_memory_across_tokenization_tasks():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_samples = pool.submit(resident_bytes_during, 16).result()
    assert min(rss_samples[-3:]) - min(rss_samples[3:6]) < 15 * MEGABYTE


def test_packing_limits_arrow_batch_size(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["id"][:1], "batch_bytes": [batch.nbytes]}
            )

    docs = spark.range(2_000, numPartitions=1).withColumn("text", lit("word " * 1_000))
    pieces = docs.mapInArrow(measure_batches, "doc_id long, batch_bytes long")
    packed = pack_pieces(pieces.withColumns({"start": lit(0), "length": lit(1)}))
    batch_sizes = [row.batch_bytes for row in packed.collect()]
    assert sum(batch_sizes) >= 2_000 * 5_000 and max(batch_sizes) < 2 * MEGABYTE


def test_restores_batch_size_after_exception(spark):
    with pytest.raises(RuntimeError), corpus.small_batches(spark):
        raise RuntimeError
    assert spark.conf.get(corpus.BATCH_SETTING, None) is None


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(corpus.BATCH_SETTING, "8m")
    with corpus.small_batches(session):
        assert session.conf.get(corpus.BATCH_SETTING) == "8m"
    assert session.conf.get(corpus.BATCH_SETTING) == "8m"
