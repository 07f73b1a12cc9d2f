"""Skew-tolerant running aggregates over each key's ordered rows.

A plain window sends all rows of a key to one task, and the placeholder phone number alone can
account for a third of the calls. This module detects hot keys by sampling and range-partitions
their rows into slices of roughly equal size. The window runs within each slice, and a small table
of slice totals carries the result over from one slice to the next. Other keys are not split.
Sampling only affects load balancing: any choice of slice boundaries gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    from_json,
    get,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from dialbook.functions.columns import alias_columns
from dialbook.functions.numbers import zero_if_null
from dialbook.operators.skew import (
    SAMPLES_PER_SLICE,
    key_hash,
    get_min_slice_rows,
    get_max_slices,
)

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, value: Column | str) -> RunningAggregate:
        """Create a running sum that is 0 over an empty window."""
        return cls(
            value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
        )

    @classmethod
    def count(cls, condition: Column | None = None) -> RunningAggregate:
        """Create a running count of all rows, or of those matching ``condition``."""
        return cls.total(lit(1) if condition is None else condition.cast("int"))

    @classmethod
    def greatest(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.max, F.greatest)

    @classmethod
    def least(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.min, F.least)


class Sequences:
    """A window partitioned by ``keys`` and sorted by ``order_cols``; global if there are no keys.

    ``order_cols`` must be unique within a key unless ``copies`` is set, in which case rows at the
    same sort position are duplicates and only one is kept. Deduplication happens inside the
    window, which saves a shuffle.

    The constructor eagerly counts and samples ``like``, which can be the input itself or any
    cheaper DataFrame with the same distribution of those columns.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        copies: bool = False,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_cols)
        self._copies = copies
        self._position = struct(key_hash(keys).alias("_key"), *order_cols)
        self._cuts = _choose_slice_boundaries(
            like.select(self._position.alias("position"))
        )

    def before(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each aggregate over the strictly preceding rows with the same key."""
        return self._scan(rows, aggregates, asc)

    def after(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each aggregate over the strictly following rows with the same key."""
        return self._scan(rows, aggregates, desc)

    def _scan(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_window(
            partition_cols: list[str], order_cols: list[str]
        ) -> WindowSpec:
            return Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )

        def with_preceding_frame(window: WindowSpec) -> WindowSpec:
            return window.rowsBetween(Window.unboundedPreceding, -1)

        # Duplicates of a row cannot be split across slices, so drop them first if they cause skew.
        sliced = self._sliced(
            rows.distinct() if self._copies and self._cuts.crowded else rows
        )
        slice_keys = [*self._keys, "_slice"]
        slice_window = build_window(slice_keys, self._order)
        windowed = sliced
        if self._copies:
            sort_key = struct(*self._order)
            is_duplicate = lag(sort_key).over(slice_window).eqNullSafe(sort_key)
            windowed = sliced.withColumn("_copy", is_duplicate).filter(~col("_copy"))
        agg_exprs = {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
        windowed = windowed.withColumns(
            {
                name: expr.over(with_preceding_frame(slice_window))
                for name, expr in agg_exprs.items()
            }
        )

        carry_over = dict.fromkeys(aggregates, lit(None))
        if self._cuts.count:
            hot_rows = sliced.filter(key_hash(self._keys).isin(self._cuts.keys))
            carry_window = with_preceding_frame(build_window(self._keys, ["_slice"]))
            carry_exprs = [
                agg.aggregate(name).over(carry_window).alias(name)
                for name, agg in aggregates.items()
            ]
            totals = (
                (hot_rows.distinct() if self._copies else hot_rows)
                .groupBy(*slice_keys)
                .agg(*alias_columns(agg_exprs))
                .select(
                    struct(*slice_keys).alias("_group"),
                    struct(*carry_exprs).alias("_carry"),
                )
            )
            # Safe to broadcast: one row per hot-key slice, at most twice the number of boundaries.
            same_slice = struct(*slice_keys) == col("_group")
            windowed = windowed.join(broadcast(totals), same_slice, "left")
            carry_over = {name: col("_carry")[name] for name in aggregates}

        results = {
            name: agg.combine(col(name), carry_over[name])
            for name, agg in aggregates.items()
        }
        return windowed.select(*rows.columns, *alias_columns(results))

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row for hot keys, else null.

        The binary search is a single ``aggregate`` expression. A projection per step would run
        faster, but its planning time grows exponentially with the number of steps.
        """
        if not self._cuts.count:
            return rows.withColumn("_slice", lit(None).cast("int"))

        def advance_search(index: Column, step: Column) -> Column:
            boundary_reached = get(self._cuts.positions, index + step - 1) <= col(
                "_position"
            )
            return when(boundary_reached, index + step).otherwise(index)

        steps = [2**power for power in reversed(range(self._cuts.count.bit_length()))]
        is_hot = col("_position._key").isin(self._cuts.keys)
        slice_index = when(is_hot, F.aggregate(lit(steps), lit(0), advance_search))
        with_position = rows.withColumn("_position", self._position)
        return with_position.withColumn("_slice", slice_index).drop("_position")


@dataclass(frozen=True)
class _SliceBoundaries:
    """Hot-key hashes, their sorted slice boundaries and the number of boundaries.

    ``crowded`` is true if a single sort position has enough rows to fill a slice.
    """

    keys: list[int]
    positions: Column | None = None
    count: int = 0
    crowded: bool = False


def _choose_slice_boundaries(positions: DataFrame) -> _SliceBoundaries:
    spark = positions.sparkSession
    row_count = positions.count()
    slice_rows = max(get_min_slice_rows(spark), row_count // get_max_slices(spark))
    if row_count <= slice_rows:
        return _SliceBoundaries([])

    # Sample roughly this many rows per slice, regardless of table size.
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    sample = (
        positions.sample(samples_per_slice / slice_rows, seed=0)
        .groupBy("position")
        .count()
    )
    row_number = F.row_number().over(
        Window.partitionBy("position._key").orderBy("position")
    )
    with_boundaries = sample.withColumn(
        "cut", when(row_number % samples_per_slice == 0, col("position"))
    )
    hot_keys, boundaries_json, boundary_count, has_duplicate_skew = with_boundaries.agg(
        collect_set("cut._key"),
        to_json(collect_list("cut"), _JSON_OPTIONS),
        F.count("cut"),
        zero_if_null(F.max("count")) >= samples_per_slice,
    ).first()
    boundaries = from_json(
        lit(boundaries_json), f"array<{positions.dtypes[0][1]}>", _JSON_OPTIONS
    )
    return _SliceBoundaries(
        hot_keys, sort_array(boundaries), boundary_count, has_duplicate_skew
    )


def with_row_number(
    rows: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. The input is read several times, so stage it first."""
    numbered = Sequences(rows, [], order_cols).before(
        rows, **{output_col: RunningAggregate.count()}
    )
    return numbered.withColumn(output_col, col(output_col) + 1)
