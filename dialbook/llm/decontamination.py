"""Finding and removing benchmark passages in training documents, with built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    translate,
    when,
    xxhash64,
)

from dialbook.llm.corpus import (
    left_join_as_struct,
    document_key,
    exclude_spans,
    prefilter_by_key,
    unique_column_name,
)
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import stack
from dialbook.sources.workspace import stage

# Every ASCII character but letters and digits parts words.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_hashes: int = 4_000_000,
) -> DataFrame:
    """``(key, doc_id, n_words, n_hit, item_ids, spans, contaminated)`` for each document.

    A window is ``window_words`` consecutive words of a benchmark item ``(item_id, text)``, or all
    the words of a shorter one; A-Z count as a-z. A document's word is hit if it lies in an
    occurrence of a window, and the document is contaminated if ``min_hit_percent`` of its words
    are. ``spans`` lists the hit word ranges ``[start, stop)`` and ``item_ids`` the items, as text.

    The windows' hashes are broadcast and every position of every text is probed in the scan, so
    only hits are shuffled. Those are then verified word for word. A benchmark of more than
    ``max_broadcast_hashes`` windows is taken in blocks of about that size, with one scan each.

    Null and empty texts have no words and are clean, as is everything if the benchmark is empty.
    Rows equal in ``doc_id`` and ``text`` give one row. An item without ``item_id`` hits words but
    is not listed, and a repeated one is listed once. Other columns are ignored.
    """
    windows = stage(_benchmark_ngrams(benchmark, window_words))
    count, lengths = windows.agg(
        F.count("*"), sort_array(collect_set("length"))
    ).first()
    blocks = max(1, -(-count // max_broadcast_hashes))
    block = pmod("hash", lit(blocks))
    probes = stack(
        *(
            stage(
                _find_candidate_ngrams(docs, windows.filter(block == n), lengths or [1])
            )
            for n in range(blocks)
        )
    )
    verified = lookup_join(
        probes.distinct(), windows.drop("hash"), "ngram", like=probes
    )
    hit = col("n_hit")
    contaminated = (hit > 0) & (100 * hit >= min_hit_percent * col("n_words"))
    return _merge_hits_per_document(verified).withColumn("contaminated", contaminated)


def remove_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """The rows, with all their columns, that :func:`find_contamination` did not condemn."""
    name = unique_column_name(docs, "_report")
    condemned = stage(report.filter("contaminated").select("key", "contaminated"))
    suspects, clean = prefilter_by_key(docs, condemned)
    marked = left_join_as_struct(suspects, document_key(), condemned, name)
    return clean.union(marked.filter(col(name).isNull()).drop(name))


def remove_spans(docs: DataFrame, report: DataFrame) -> DataFrame:
    """All the rows, with each hit word and the separators after it cut out of ``text``."""
    name = unique_column_name(docs, "_report")
    marked = left_join_as_struct(
        docs, document_key(), report.filter("n_hit > 0").select("key", "spans"), name
    )
    words = regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    rest = array_join(exclude_spans(words, col(name)["spans"]), "")
    cut = concat(regexp_extract("text", f"^[{_SEPARATORS}]*", 0), rest)
    text = when(col(name).isNull(), col("text")).otherwise(cut)
    return marked.withColumn("text", text).drop(name)


def _words() -> Column:
    lowered = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(f"[^{_SEPARATORS}]+"), 0).alias("words")


def _window_hash(longest: int) -> Column:
    """The hash of ``length`` of the ``words`` from ``start``, without building their text."""
    start, length = col("start"), col("length")
    return xxhash64(
        *(when(length > n, get("words", start + n)) for n in range(longest))
    )


def _window_text() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ")


def _benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """``(ngram, hash, length, item_ids)`` for each distinct window."""
    return (
        benchmark.select(col("item_id").cast("string"), _words())
        .withColumn("length", least(size("words"), lit(width)))
        .filter("length > 0")
        .withColumn("start", explode(sequence(lit(0), size("words") - col("length"))))
        .withColumns({"ngram": _window_text(), "hash": _window_hash(width)})
        .groupBy("ngram", "hash", "length")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _find_candidate_ngrams(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """The ``ngram`` at each ``start`` whose hash is known, and each document's first position."""
    hashes = broadcast(windows.select("hash").distinct())
    known = col("hash").isNotNull()
    return (
        docs.select(document_key().alias("key"), "doc_id", _words())
        .select("*", posexplode_outer("words").alias("start", "word"))
        .withColumn("length", explode(lit(lengths)))
        .join(hashes, _window_hash(lengths[-1]) == col("hash"), "left")
        .filter(known | (coalesce("start", lit(0)) == 0))
        .select(
            "key",
            "doc_id",
            size("words").cast("long").alias("n_words"),
            "start",
            when(known, _window_text()).alias("ngram"),
        )
    )


def _merge_hits_per_document(verified: DataFrame) -> DataFrame:
    """Merge each document's overlapping occurrences. Rows without a ``length`` hit nothing."""
    earlier = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("start")
    stop = col("start") + col("length")
    reach = col("reach")
    opens = stop.isNotNull() & (reach.isNull() | (start > reach))
    starts = sort_array(collect_list(when(opens, start)))
    stops = array_append(sort_array(collect_list(when(opens, reach))), F.max(stop))
    return (
        verified.withColumn("reach", F.max(stop).over(earlier))
        .groupBy("key", "doc_id", "n_words")
        .agg(
            F.sum(greatest(stop - greatest(start, reach), lit(0))).alias("n_hit"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
            starts.alias("start"),
            array_compact(stops).alias("stop"),
        )
        .withColumn("spans", arrays_zip("start", "stop"))
        .drop("start", "stop")
    )
