"""Skew-tolerant window functions.

A standard window sorts each group in a single task, which becomes a straggler when one merchant or
peer group holds a large share of the rows. `GroupOrder` samples the input, range-partitions only
these hot groups into slices, evaluates the window within each slice, and adjusts the result using
a one-row summary per slice. The result matches a standard window for any choice of slice
boundaries. If there are no hot groups, the plan is a standard window.

    order = GroupOrder.fit(payments, ["user_id"], ["tx_timestamp", "tx_id"])
    order.with_columns(payments, spent=running_sum("amount"), previous_time=lag("tx_timestamp"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_column
from peerwatch.operators.grouping import get_shuffle_partitions, estimate_num_partitions
from peerwatch.operators.relational import join_null_safe

# Config key for the minimum number of rows per slice.
MIN_SLICE_SETTING = "spark.peerwatch.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 5000
SLICES_PER_PARTITION = 4
# Limits the size of the sample, the boundary list and the broadcast table of slice summaries.
MAX_SLICES = 8192
SAMPLE_ROWS_PER_SLICE = 32

_SLICE = "_slice"
_SALT = "_salt"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per slice and merged across slices.

    `within` evaluates the function over a window. `summary` aggregates a slice, given each row's
    sort key. `carry` computes each slice's carry-over value from the summaries, using a window over
    the group's slices. `combine` merges the `within` and `carry` values into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_to_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _is_tied_slice() -> Column:
    """Check for an odd slice, whose rows all equal a boundary and can be salted instead of sorted."""
    return F.col(_SLICE).bitwiseAND(1) == 1


def rank() -> WindowFunction:
    """Return the 1-based rank. Tied rows share a rank and leave a gap after it."""
    return WindowFunction(
        within=lambda window: F.rank().over(window).cast("long"),
        summary=lambda sort_key: F.count("*"),
        carry=lambda row_counts, slice_window: F.sum(row_counts).over(
            _preceding_frame(slice_window)
        ),
        combine=lambda within, carry: within + _null_to_zero(carry),
    )


def running_sum(value: Column | str) -> WindowFunction:
    """Return the cumulative sum through the current row and its ties, treating null as 0."""
    term = _null_to_zero(as_column(value))
    is_tied = _is_tied_slice()
    return WindowFunction(
        within=lambda window: F.sum(term).over(window),
        summary=lambda sort_key: F.sum(term),
        carry=lambda sums, slice_window: F.sum(sums).over(slice_window)
        - F.when(is_tied, 0).otherwise(sums),
        combine=lambda within, carry: _null_to_zero(carry)
        + F.when(is_tied, 0).otherwise(within),
    )


def group_sum(value: Column | str) -> WindowFunction:
    """Return the sum over the entire group."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda within, carry: F.coalesce(carry, within),
    )


def lag(value: Column | str) -> WindowFunction:
    """Return the previous row's value. Requires non-null values and an ordering without ties."""
    return WindowFunction(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda last_values, slice_window: F.lag(last_values).over(slice_window),
        combine=F.coalesce,
    )


def lead(value: Column | str) -> WindowFunction:
    """Return the next row's value. Requires non-null values and an ordering without ties."""
    return WindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda first_values, slice_window: F.lead(first_values).over(
            slice_window
        ),
        combine=F.coalesce,
    )


def last_non_null(value: Column | str) -> WindowFunction:
    """Forward-fill the last non-null value. Rows with a value must not tie with any other row."""
    return WindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(window),
        summary=lambda sort_key: F.max_by(
            value, F.when(as_column(value).isNotNull(), sort_key)
        ),
        carry=lambda last_values, slice_window: F.last(
            last_values, ignorenulls=True
        ).over(_preceding_frame(slice_window)),
        combine=F.coalesce,
    )


def max_preceding(value: Column | str) -> WindowFunction:
    """Return the maximum over preceding rows, excluding ties. Requires one integer sort column."""
    return WindowFunction(
        within=lambda window: F.max(value).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda sort_key: F.max(value),
        carry=lambda max_values, slice_window: F.max(max_values).over(
            _preceding_frame(slice_window)
        ),
        combine=F.greatest,
    )


def min_among_ties(value: Column | str) -> WindowFunction:
    """Return the minimum over the current row and its ties."""
    return WindowFunction(
        within=lambda window: F.min(value).over(window.rangeBetween(0, 0)),
        summary=lambda sort_key: F.min(value),
        carry=lambda min_values, slice_window: F.when(_is_tied_slice(), min_values),
        combine=F.least,
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted, JSON-encoded slice boundaries for hot groups, and those groups' key hashes."""

    points: Sequence[str]
    point_type: str
    groups: Sequence[int]

    def constant(self, start: int = 0, step: int = 1) -> Column:
        """Return every `step`-th boundary as a constant array that Spark evaluates once."""
        json_array = f"[{','.join(self.points[start::step])}]"
        return F.from_json(
            F.lit(json_array), f"array<{self.point_type}>", _JSON_OPTIONS
        )


@dataclass(frozen=True)
class GroupOrder:
    """A window partitioned by `keys` and sorted by `order`, ascending with nulls first.

    Negate a numeric column to sort descending. With no keys, the whole table is one group. `tasks`
    is set when the input needs more tasks than the session has shuffle partitions.
    """

    keys: tuple[str, ...]
    order: tuple[Column, ...]
    cuts: _SliceBoundaries | None = None
    tasks: int | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "GroupOrder":
        """Count and sample `df` to detect hot groups and choose their slice boundaries.

        Boundaries only affect load balancing, so `df` can be any cheaper DataFrame with a similar
        distribution, such as the input before deduplication.
        """
        base_order = cls(tuple(keys), tuple(map(as_column, order)))
        conf = df.sparkSession.conf
        row_count = df.count()
        num_partitions = estimate_num_partitions(df, row_count)
        if num_partitions > get_shuffle_partitions(df):
            base_order = replace(base_order, tasks=num_partitions)
        num_slices = min(
            MAX_SLICES,
            SLICES_PER_PARTITION * num_partitions,
            row_count // int(conf.get(MIN_SLICE_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
        )
        if num_slices < 3:
            return base_order
        return replace(
            base_order, cuts=base_order._sample_cuts(df, row_count, num_slices)
        )

    def with_columns(
        self,
        df: DataFrame,
        source_df: DataFrame | None = None,
        /,
        **functions: WindowFunction,
    ) -> DataFrame:
        """Add one column for each named window function.

        Hot groups are scanned a second time to compute slice summaries. If `df` only adds columns
        to a cheaper `source_df`, pass that DataFrame to scan it instead.
        """
        if self.cuts is None:
            if self.tasks and self.keys:
                df = df.repartition(self.tasks, *self.keys)
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: f.within(window) for name, f in functions.items()}
            )

        sliced_df = self._with_slices(df)
        # Exact duplicates hash the same, so include the partition ID to keep them spread out.
        salt = F.hash(*df.columns, F.spark_partition_id())
        salted_df = sliced_df.withColumn(_SALT, F.when(_is_tied_slice(), salt))
        partition_cols = [*self.keys, _SLICE, _SALT]
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        # Repartition explicitly, or Spark would reuse an existing partitioning on the keys alone.
        num_partitions_arg = [self.tasks] if self.tasks else []
        windowed_df = salted_df.repartition(
            *num_partitions_arg, *partition_cols
        ).withColumns(
            {f"_within_{name}": f.within(window) for name, f in functions.items()}
        )
        summary_input_df = (
            sliced_df if source_df is None else self._with_slices(source_df)
        )
        carry_df = F.broadcast(self._carries(summary_input_df, functions))
        result_cols = {
            name: f.combine(F.col(f"_within_{name}"), F.col(f"_carry_{name}"))
            for name, f in functions.items()
        }
        combined_df = join_null_safe(
            windowed_df, carry_df, [*self.keys, _SLICE], "left"
        ).withColumns(result_cols)
        return combined_df.select(*dict.fromkeys([*df.columns, *functions]))

    def is_hot(self) -> Column:
        """Return whether a row belongs to a hot group that is split into slices."""
        return (
            F.lit(False)
            if self.cuts is None
            else self._group_hash().isin(*self.cuts.groups)
        )

    def _carries(
        self, sliced_df: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        """Compute one row of carry-over values per hot-group slice (at most three per boundary)."""
        summaries = [
            f.summary(self._point()).alias(f"_of_{name}")
            for name, f in functions.items()
        ]
        group_hash = F.max(self._group_hash()).alias("_group")
        summary_df = (
            sliced_df.where(self.is_hot())
            .groupBy(*self.keys, _SLICE)
            .agg(group_hash, *summaries)
        )
        slice_window = Window.partitionBy("_group", *self.keys).orderBy(_SLICE)
        carry_cols = [
            f.carry(F.col(f"_of_{name}"), slice_window).alias(f"_carry_{name}")
            for name, f in functions.items()
        ]
        return summary_df.select(*self.keys, _SLICE, *carry_cols)

    def _group_hash(self) -> Column:
        null_flags = [F.isnull(key) for key in self.keys]
        return F.xxhash64(F.lit(0), *self.keys, *null_flags)

    def _point(self) -> Column:
        """Build a composite sort key from the group hash and the ordering columns."""
        sort_cols = [
            column.alias(f"part{index}") for index, column in enumerate(self.order)
        ]
        return F.struct(self._group_hash().alias("group"), *sort_cols)

    def _sample_cuts(
        self, df: DataFrame, row_count: int, num_slices: int
    ) -> _SliceBoundaries | None:
        """Pick evenly spaced boundaries from a sorted sample; groups with two or more are hot."""
        stride = min(SAMPLE_ROWS_PER_SLICE, row_count // num_slices)
        sample_df = df.sample(num_slices * stride / row_count, seed=0)
        points_df = sample_df.select(self._point().alias("point"))
        candidates = F.filter(
            F.sort_array(F.collect_list("point")), lambda _, index: index % stride == 0
        )

        def has_neighbour_in_group(point: Column, index: Column) -> Column:
            return point.group.isin(
                F.get("spaced", index - 1).group, F.get("spaced", index + 1).group
            )

        hot_points = F.filter("spaced", has_neighbour_in_group)
        json_points = F.transform(
            hot_points, lambda point: F.to_json(point, _JSON_OPTIONS)
        )
        boundaries, group_hashes = (
            points_df.agg(candidates.alias("spaced"))
            .select(json_points, hot_points.group)
            .first()
        )
        point_type = points_df.schema["point"].dataType.simpleString()
        return (
            _SliceBoundaries(boundaries, point_type, sorted(set(group_hashes)))
            if boundaries
            else None
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        """Assign hot rows a slice ID: 2 * (boundaries below the row), plus 1 if on a boundary.

        A binary search computes the number of lower boundaries one bit at a time. Each bit gets a
        separate projection, which keeps the search in generated code.
        """
        sort_key = F.col("_point")
        num_below = F.col("_below")

        def append_bit(next_bit: Column) -> Column:
            return F.shiftleft(num_below, 1).bitwiseOR(F.when(next_bit, 1).otherwise(0))

        hot_sort_key = F.when(self.is_hot(), self._point().cast(self.cuts.point_type))
        search_df = df.withColumns({"_point": hot_sort_key, "_below": F.lit(0)})
        for bit in reversed(range(len(self.cuts.points).bit_length())):
            midpoints = self.cuts.constant(start=2**bit - 1, step=2 ** (bit + 1))
            search_df = search_df.withColumn(
                "_below", append_bit(sort_key > F.get(midpoints, num_below))
            )
        slice_id = append_bit(sort_key == F.get(self.cuts.constant(), num_below))
        return search_df.select(
            *df.columns, F.when(sort_key.isNotNull(), slice_id).alias(_SLICE)
        )
