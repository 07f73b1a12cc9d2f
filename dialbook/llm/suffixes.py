"""A generalised suffix array over numeric sequences, built by distributed prefix doubling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zip_with,
)

from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null, stack
from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.sources.workspace import stage

# Longest common prefixes (LCPs) are computed on every fifth level, comparing 32 blocks at a time.
_LEVEL_STEP = 5
_END_SENTINEL = -1


def with_sort_rank(df: DataFrame, output_col: str) -> DataFrame:
    """Add a non-consecutive sort rank to distinct rows. Each task sorts only its own range."""
    ordered = df.repartitionByRange(*df.columns).sortWithinPartitions(*df.columns)
    return ordered.withColumn(output_col, monotonically_increasing_id())


class SuffixArray:
    """A suffix array over sequences given as rows ``(position, start, stop, symbol, ...)``.

    A sequence occupies positions ``start`` to ``stop - 1``. Level ``k`` ranks each suffix by its
    first ``2**k`` symbols, using the ranks of the two halves from level ``k - 1``. Only distinct
    rank pairs are sorted, so duplicates cause no skew. A sequence is dropped once a level covers
    its full length, so later passes process only the few long sequences. Every level is staged in
    the shared workspace.
    """

    def __init__(self, symbols: DataFrame) -> None:
        self._levels = [
            _stage_rank_level(symbols.withColumn("ranks", array("symbol")), 0)
        ]
        length = col("stop") - col("start")
        max_length = self._levels[0].agg(F.max(length)).first()[0] or 1
        for level in range((max_length - 1).bit_length()):
            unsorted = self._levels[level].filter(length > 2**level)
            pairs = with_sort_rank(unsorted.select("head", "tail").distinct(), "rank")
            refined = lookup_join(unsorted, pairs, ["head", "tail"], "inner")
            refined = refined.withColumn("ranks", array_append("ranks", col("rank")))
            self._levels.append(_stage_rank_level(refined.drop("rank"), level + 1))

    @property
    def suffixes(self) -> DataFrame:
        """The input rows with ``ranks``, a key that preserves suffix order and equality."""
        length = col("stop") - col("position")
        fully_ranked = (
            level_df.filter(length.between(2**level // 2 + 1, 2**level))
            for level, level_df in enumerate(self._levels)
        )
        return stack(*fully_ranked).drop("head", "tail")

    def with_intervals(self, max_depth: int) -> DataFrame:
        """Return the input rows with the LCP ``intervals`` that contain each suffix.

        For each depth up to ``max_depth``, an interval is a maximal range of the array in which
        adjacent suffixes share at least that many leading symbols. It is represented as
        ``(length, original)``: the LCP length of all its suffixes, which may exceed the depth,
        and their minimum position.

        Identical suffixes are deduplicated and the array is scanned in range partitions, so neither
        duplicates nor a very wide interval can overload a single task.
        """
        first = F.min(struct("position", "start", "stop")).alias("first")
        distinct = stage(self.suffixes.groupBy("ranks").agg(first))
        ordering = Sequences(distinct, [], ["ranks"])
        depths = range(1, max_depth + 1)
        intervals = stage(
            _lcp_intervals(self._with_lcp(distinct, ordering), ordering, depths)
        )
        enclosing = stage(_enclosing_intervals(distinct, intervals, depths))
        return lookup_join(self.suffixes, enclosing, "ranks").drop("ranks")

    def common_prefix(
        self, pairs: DataFrame, left: str, right: str, output_col: str
    ) -> DataFrame:
        """Add the LCP length of two suffixes, each given as a ``(position, start)`` struct column.

        Equal ranks imply equal blocks, so the prefix is extended by progressively smaller blocks.
        """
        pairs = pairs.withColumn(output_col, lit(0).cast("long"))
        for level in reversed(range(0, max(len(self._levels) - 1, 1), _LEVEL_STEP)):
            blocks = self._blocks(level)
            for side in (left, right):
                offset = col(side)["position"] - col(side)["start"] + col(output_col)
                steps = range(0, 2 ** (level + _LEVEL_STEP), 2**level)
                next_ranks = array(
                    *(get("_blocks", col("_place") + step) for step in steps)
                )
                pairs = (
                    pairs.withColumn("_place", offset.cast("int"))
                    .join(blocks, col(side)["start"] == col("_sequence"), "left")
                    .withColumn(f"_{side}", next_ranks)
                    .drop("_place", "_sequence", "_blocks")
                )
            is_equal = zip_with(
                f"_{left}", f"_{right}", lambda a, b: coalesce(a == b, lit(False))
            )
            n_matched = array_position(array_append(is_equal, False), False) - 1
            pairs = pairs.withColumn(output_col, col(output_col) + n_matched * 2**level)
        return pairs.drop(f"_{left}", f"_{right}")

    def _with_lcp(self, distinct: DataFrame, ordering: Sequences) -> DataFrame:
        """Add ``lcp``, the length of the prefix that each suffix shares with its predecessor."""
        previous = RunningAggregate.greatest(
            struct("ranks", "first.position", "first.start")
        )
        pairs = stage(ordering.before(distinct, previous=previous))
        same_first_symbol = col("ranks")[0].eqNullSafe(col("previous.ranks")[0])
        with_lcp = stack(
            pairs.filter(~same_first_symbol).withColumn("lcp", lit(0)),
            stage(
                self.common_prefix(
                    pairs.filter(same_first_symbol), "first", "previous", "lcp"
                )
            ),
        )
        return with_lcp.drop("previous")

    def _blocks(self, level: int) -> DataFrame:
        """Collect the ranks of each sequence's full ``2**level``-symbol blocks, by position."""
        full_blocks = self._levels[level].filter(
            col("position") + 2**level <= col("stop")
        )
        ranks = sort_array(collect_list(struct("position", "head")))["head"]
        return full_blocks.groupBy(col("start").alias("_sequence")).agg(
            ranks.alias("_blocks")
        )


def _lcp_intervals(
    suffixes: DataFrame, ordering: Sequences, depths: range
) -> DataFrame:
    """Return ``(ranks, depth, length, original)`` for each LCP interval, keyed by its first suffix.

    An interval starts wherever ``lcp`` falls below the depth. Its common prefix is bounded by the
    length of its first suffix and by the ``lcp`` of the remaining suffixes.
    """
    position = col("first.position")
    ranks = col("ranks")
    lcp = col("lcp")
    starts = {
        f"opener_{depth}": RunningAggregate.greatest(when(lcp < depth, ranks))
        for depth in depths
    }

    def build_membership(depth: int) -> Column:
        is_start = lcp < depth
        return struct(
            lit(depth).alias("depth"),
            when(is_start, ranks).otherwise(col(f"opener_{depth}")).alias("ranks"),
            when(is_start, col("first.stop") - position).otherwise(lcp).alias("shared"),
        )

    return (
        ordering.before(suffixes, **starts)
        .select(position, inline(array(*map(build_membership, depths))))
        .filter(col("shared") >= col("depth"))
        .groupBy("ranks", "depth")
        .agg(F.min("shared").alias("length"), F.min("position").alias("original"))
    )


def _enclosing_intervals(
    suffixes: DataFrame, intervals: DataFrame, depths: range
) -> DataFrame:
    """Return ``(ranks, intervals)``: the latest interval at each depth up to the suffix length."""
    size = (col("first.stop") - col("first.position")).cast("int").alias("size")
    events = stack(intervals, suffixes.select("ranks", size))
    entry = struct("ranks", struct("length", "original").alias("interval"))
    latest = {
        f"open_{n}": RunningAggregate.greatest(when(col("depth") == n, entry))
        for n in depths
    }
    # Interval rows have a null size, so each sorts before its first suffix.
    scanned = Sequences(events, [], ["ranks", "size", "depth"]).before(events, **latest)
    enclosing = F.slice(array(*latest)["interval"], 1, col("size"))
    return filter_not_null(scanned, "size").select(
        "ranks", array_distinct(enclosing).alias("intervals")
    )


def _stage_rank_level(df: DataFrame, level: int) -> DataFrame:
    """Stage each suffix with its rank at this level (``head``) and the next block's (``tail``)."""
    head = col("ranks")[level]
    window = Window.partitionBy("start").orderBy("position")
    tail = lead(head, 2**level, _END_SENTINEL).over(window)
    return stage(df.withColumns({"head": head, "tail": tail}))
