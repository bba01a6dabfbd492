"""Skew-tolerant row numbers and running aggregates over ordered groups.

A window function sorts each group in a single task. When a group is too large for that, the table is range
partitioned into slices at sampled boundaries. Each slice computes its local aggregates and merges them with the
carry-over from the preceding slices. The rows are still shuffled only once.
"""

from collections.abc import Callable, Sequence
from copy import copy
from math import ceil, inf, log2
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from anteroom.functions.text import exact_json
from anteroom.scale.lineage import checkpoint_rows
from anteroom.scale.skew import (
    estimate_group_sizes,
    get_max_group_rows,
    broadcast_or_salted_join,
)

_MIN_SLICES, _MAX_SLICES = 2**11, 2**15
_SAMPLES_PER_SLICE = 8
_SLICE_KEY = ["_slice", "_keys"]


class MergeableAggregate(NamedTuple):
    """An aggregate that supports partial aggregation, with a SQL template that merges two partial results."""

    function: str
    value: str
    combine: str


def sum_agg(expr: str) -> MergeableAggregate:
    """Build an aggregate that sums a SQL expression, returning 0 for empty input."""
    return MergeableAggregate("sum", expr, "coalesce({}, 0) + coalesce({}, 0)")


def max_agg(expr: str) -> MergeableAggregate:
    """Build a max aggregate that ignores nulls. For a struct led by the sort columns, it picks the latest value."""
    return MergeableAggregate("max", expr, "greatest({}, {})")


def min_agg(expr: str) -> MergeableAggregate:
    """Build a min aggregate that ignores nulls. For a struct led by the sort columns, it picks the earliest value."""
    return MergeableAggregate("min", expr, "least({}, {})")


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``order`` must be unique within each group. Group sizes are estimated on construction. If ``rows`` is expensive
    to compute, pass ``like``, a DataFrame with a similar distribution of the same columns, to sample instead.
    In that case ``rows`` is checkpointed if a group has to be split, since it is then read more than once.

    The carry-over between slices is at most two rows per boundary. It is broadcast unless ``large_totals`` indicates
    that the aggregates hold values of unbounded size, such as text. ``limit`` lowers the size threshold for
    splitting a group. Set ``all_small`` to skip the estimate when all groups are known to be small.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        large_totals: bool = False,
        limit: int | None = None,
        all_small: bool = False,
    ):
        self._keys, self._order = list(keys), list(order)
        self._large_totals = large_totals
        self._cuts = (
            [] if all_small else self._cut_points(rows if like is None else like, limit)
        )
        self._rows = rows
        if self._cuts:
            self._rows = self._sliced(rows if like is None else checkpoint_rows(rows))
            boundaries_df = rows.sparkSession.range(1, numPartitions=1).select(
                F.inline(F.concat(*self._cuts))
            )
            split_keys_df = boundaries_df.select(F.struct(*keys).alias("_keys"))
            self._cut_groups = self._rows.join(
                F.broadcast(split_keys_df), "_keys", "left_semi"
            )

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregate columns added so far."""
        return self._rows.drop(*_SLICE_KEY)

    def numbered(self, name: str = "position") -> Self:
        """Add a 1-based row number within each group."""
        return self.running(**{name: sum_agg("1")})

    def running(self, **aggregates: MergeableAggregate) -> Self:
        """Add running aggregates within each group, including the current row."""
        return self._with_totals(aggregates, last=Window.currentRow, direction=F.asc)

    def before(self, **aggregates: MergeableAggregate) -> Self:
        """Add aggregates over the preceding rows in each group, excluding the current row."""
        return self._with_totals(aggregates, last=-1, direction=F.asc)

    def after(self, **aggregates: MergeableAggregate) -> Self:
        """Add aggregates over the following rows in each group, excluding the current row."""
        return self._with_totals(aggregates, last=-1, direction=F.desc)

    def pages(self, requests_df: DataFrame, page_size: int) -> DataFrame:
        """Join each page request (the group keys and a 0-based ``page``) to the rows on that page.

        Adds a ``position`` column. Slices that overlap no requested page are counted but never sorted.
        """
        df = (
            self._slices_with(requests_df, page_size)
            if self._cuts
            else self._rows.withColumn("_skipped", F.lit(0))
        )
        local_row_number = F.row_number().over(
            Window.partitionBy(self._partition).orderBy(self._order)
        )
        return (
            df.withColumn("position", local_row_number.cast("long") + F.col("_skipped"))
            .withColumn("page", F.expr(f"(position - 1) DIV {page_size}"))
            .drop("_skipped", *_SLICE_KEY)
            .join(requests_df, [*self._keys, "page"])
        )

    @property
    def _partition(self) -> list[str]:
        return (
            _SLICE_KEY if self._cuts else reorder_keys_for_sort(self._rows, self._keys)
        )

    def _cut_points(self, rows: DataFrame, limit: int | None) -> list[Column]:
        """Return the slice boundaries as a binary search tree, with one constant array per level.

        The list is empty if no group needs splitting. The upper bound on the number of boundaries depends on
        the shuffle partition count, regardless of table size.
        """
        spark = rows.sparkSession
        limit = min(limit or inf, get_max_group_rows(spark))
        max_size, total_rows = (
            estimate_group_sizes(rows, self._keys, limit)
            .selectExpr("max(_size)", "sum(_size)")
            .first()
        )
        if not max_size or max_size <= limit:
            return []
        max_useful_slices = max(
            _MIN_SLICES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        depth = ceil(log2(min(2 * total_rows / limit, max_useful_slices, _MAX_SLICES)))
        sample_size = _SAMPLES_PER_SLICE << depth
        sort_keys_df = rows.select(F.struct(*self._keys, *self._order).alias("place"))
        sorted_json = F.transform(F.sort_array(F.collect_list("place")), exact_json)
        sample = (
            sort_keys_df.sample(min(1.0, sample_size / total_rows), seed=1)
            .limit(2 * sample_size)
            .select(sorted_json)
            .first()[0]
        )

        def build_level(width: int) -> Column:
            midpoints = (
                sample[(2 * node + 1) * len(sample) // (2 * width)]
                for node in range(width)
            )
            return F.from_json(
                F.lit(f"[{','.join(midpoints)}]"),
                ArrayType(sort_keys_df.schema["place"].dataType),
            )

        return [build_level(2**level) for level in range(depth)]

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``_slice`` index, found by binary search over the boundaries, and its ``_keys`` struct."""
        rows = rows.withColumns(
            {"_place": F.struct(*self._keys, *self._order), "_slice": F.lit(0)}
        )
        for level in self._cuts:
            goes_right = F.coalesce(
                F.get(level, "_slice") <= F.col("_place"), F.lit(False)
            )
            rows = rows.withColumn(
                "_slice", F.expr("2 * _slice") + goes_right.cast("int")
            )
        return rows.withColumn("_keys", F.struct(*self._keys)).drop("_place")

    def _with_totals(
        self,
        aggregates: dict[str, MergeableAggregate],
        last: int,
        direction: Callable[[str], Column],
    ) -> Self:
        window = (
            Window.partitionBy(self._partition)
            .orderBy([direction(column) for column in self._order])
            .rowsBetween(Window.unboundedPreceding, last)
        )
        local_aggs = {
            name: F.expr(f"{agg.function}({agg.value})").over(window)
            for name, agg in aggregates.items()
        }
        merged_aggs = {
            name: F.expr(
                agg.combine.format(name, f"_carried.{name}" if self._cuts else "NULL")
            )
            for name, agg in aggregates.items()
        }
        result = copy(self)
        if not self._cuts:
            result._rows = self._rows.withColumns(local_aggs).withColumns(merged_aggs)
            return result
        carryover_df = self._carried(aggregates, direction)
        result._rows, result._cut_groups = (
            df.join(carryover_df, _SLICE_KEY, "left")
            .withColumns(local_aggs)
            .withColumns(merged_aggs)
            .drop("_carried")
            for df in (self._rows, self._cut_groups)
        )
        return result

    def _carried(
        self,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """For each slice of a split group, aggregate the slices that precede it in the given direction."""
        partials_df = self._cut_groups.groupBy(_SLICE_KEY).agg(
            *(
                F.expr(f"{agg.function}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        window = (
            Window.partitionBy("_keys")
            .orderBy(direction("_slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            F.expr(f"{agg.function}({name})").over(window).alias(name)
            for name, agg in aggregates.items()
        )
        carryover_df = partials_df.select(
            *_SLICE_KEY, F.struct(*prefix_aggs).alias("_carried")
        )
        return carryover_df if self._large_totals else F.broadcast(carryover_df)

    def _slices_with(self, requests_df: DataFrame, page_size: int) -> DataFrame:
        """Return the rows of slices that overlap a requested page, with each slice's row offset in its group."""
        ranges_df = (
            self._rows.groupBy(_SLICE_KEY)
            .count()
            .withColumn(
                "_through",
                F.sum("count").over(Window.partitionBy("_keys").orderBy("_slice")),
            )
            .withColumn("_skipped", F.expr("_through - count"))
        )
        offsets_df = requests_df.select(
            F.struct(*self._keys).alias("_wanted"),
            F.expr(f"page * {page_size}L AS _start"),
        )
        overlaps = F.expr(
            f"_keys = _wanted AND _start < _through AND _start + {page_size} > _skipped"
        )
        slices_df = ranges_df.join(offsets_df.distinct(), overlaps, "left_semi").select(
            *_SLICE_KEY, "_skipped"
        )
        return broadcast_or_salted_join(
            self._rows, slices_df, _SLICE_KEY, "inner", self._order
        )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``_rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before the
    shuffle, so even a very large group shuffles only ``n`` rows per input partition.
    """
    rank = F.row_number().over(
        Window.partitionBy(reorder_keys_for_sort(rows, keys)).orderBy(*order)
    )
    return rows.withColumn("_rank", rank).filter(f"_rank <= {n}")


def reorder_keys_for_sort(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Move string grouping keys last to speed up sorting.

    Spark compares full rows only when the first sort column ties, which is rare for IDs but common for type names.
    """
    return sorted(
        keys, key=lambda key: isinstance(rows.schema[key].dataType, StringType)
    )
