"""Deleting later copies of repeated runs of lines, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from dialbook.llm.corpus import (
    left_join_as_struct,
    document_key,
    exclude_spans,
    unique_column_name,
)
from dialbook.llm.suffixes import SuffixArray, with_sort_rank
from dialbook.operators.joins import lookup_join
from dialbook.sources.workspace import stage, staged

_LINE_PADDING = " \t\v\f\r"


def dedup_lines(
    docs: DataFrame,
    min_lines: int = 2,
    long_line_chars: int = 50,
    boilerplate_count: int = 10,
) -> DataFrame:
    """All the rows, with later copies of repeated runs cut out of ``text``, and ``n_removed``.

    A run counts if it has ``min_lines`` lines, or opens with a line that has ``long_line_chars``
    characters or occurs ``boilerplate_count`` times in the corpus. So a lone short line such as a
    heading may recur, but not often. A run's first occurrence in order of ``doc_id`` and line
    stays, also if the copy is in the same document; hence no line is lost from the corpus
    altogether. Lines are compared without outer white space. Blank lines neither break a run nor
    count in ``n_removed``; they go only from between two removed lines.

    Null and empty texts come back as they are, and a text that loses every line is empty.
    Documents without ``doc_id`` come last, and those that share one are ordered by a digest. Rows
    equal in ``doc_id`` and ``text`` are one document and all get its result. Other columns pass
    through, except one named ``n_removed``. An empty table gives no rows.
    """
    spans = (
        find_duplicate_line_ranges(docs, min_lines, long_line_chars, boilerplate_count)
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "stop"))).alias("spans"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    name = unique_column_name(docs, "_copies")
    copies = col(name)
    rest = array_join(exclude_spans(split("text", "\n"), copies["spans"]), "\n")
    results = {
        "text": when(copies.isNull(), col("text")).otherwise(rest),
        "n_removed": coalesce(copies["n_lines"], lit(0)),
    }
    return (
        left_join_as_struct(docs, document_key(), stage(spans), name)
        .withColumns(results)
        .drop(name)
    )


def find_duplicate_line_ranges(
    docs: DataFrame,
    min_lines: int = 2,
    long_line_chars: int = 50,
    boilerplate_count: int = 10,
) -> DataFrame:
    """``(key, doc_id, start, stop, n_lines)``: the line ranges that :func:`dedup_lines` cuts.

    Each interval of the suffix array is a repeated run, and all its suffixes but the earliest are
    copies. Intervals nested deeper than ``min_lines`` add nothing: shorter runs cover their lines.
    """
    with staged(_explode_nonblank_lines(docs)) as lines:
        index = SuffixArray(_line_sequences(lines, long_line_chars, boilerplate_count))
    position = col("position")
    in_document = Window.partitionBy("key").orderBy("position")

    def is_cut(run: Column) -> Column:
        return (position > run["original"]) & (
            col("counts_alone") | (run["length"] >= min_lines)
        )

    reach = F.max(position + array_max(F.filter("intervals", is_cut)["length"]))
    return (
        index.with_intervals(min_lines)
        .withColumn("reach", reach.over(in_document))
        .filter(position < col("reach"))
        .withColumn("span", col("ordinal") - row_number().over(in_document))
        .groupBy("key", "doc_id", "span")
        .agg(
            F.min("line_no").alias("start"),
            (F.max("line_no") + 1).alias("stop"),
            count("*").alias("n_lines"),
        )
        .drop("span")
    )


def _explode_nonblank_lines(docs: DataFrame) -> DataFrame:
    """Each line that is not blank, with its ``line_no`` among all and ``ordinal`` among those."""

    def described(line: Column, number: Column) -> Column:
        bare = btrim(line, lit(_LINE_PADDING))
        digest = unhex(md5(bare)).alias("digest")
        return struct(number.alias("line_no"), digest, length(bare).alias("chars"))

    lines = F.filter(
        transform(split("text", "\n"), described), lambda line: line["chars"] > 0
    )
    return (
        docs.select(document_key().alias("key"), "doc_id", "text")
        .select("key", "doc_id", posexplode(lines).alias("ordinal", "line"))
        .select("key", "doc_id", "ordinal", "line.*")
    )


def _line_sequences(
    lines: DataFrame, long_line_chars: int, boilerplate_count: int
) -> DataFrame:
    """The input of the suffix array: line IDs, at positions that follow the corpus's order.

    A line that occurs once is in no repeated run, so it is left out and ends its sequence.
    """
    counts = lines.groupBy("digest").agg(
        count_distinct("key", "ordinal").alias("count")
    )
    is_boilerplate = (col("count") >= boilerplate_count).alias("is_boilerplate")
    repeated = stage(counts.filter("count > 1").select("digest", is_boilerplate))
    corpus_order = [asc_nulls_last("doc_id"), asc("key")]
    placed = (
        lookup_join(lines, with_sort_rank(repeated, "symbol"), "digest", "inner")
        .drop("digest")
        .distinct()
        .repartitionByRange(*corpus_order)
        .sortWithinPartitions(*corpus_order, "ordinal")
        .withColumn("position", monotonically_increasing_id())
        .withColumn("skipped", col("position") - col("ordinal"))
    )
    sequence = Window.partitionBy("doc_id", "key", "skipped")
    described = {
        "start": F.min("position").over(sequence),
        "stop": F.max("position").over(sequence) + 1,
        "counts_alone": (col("chars") >= long_line_chars) | col("is_boilerplate"),
    }
    return placed.withColumns(described).drop("chars", "is_boilerplate", "skipped")
