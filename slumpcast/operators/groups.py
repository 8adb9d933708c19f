"""Running totals, look-back windows and exact percentiles within groups of any size.

A window function processes each group in a single task. That is fastest for small, bounded
groups but does not scale to groups that grow with the data, such as a whole season or the games
of a placeholder batter. :class:`SmallGroups` and :class:`LargeGroups` implement the same
operations with the same results, so a calculation is written once and
:func:`apply_with_skew_handling` routes each group to the appropriate implementation.

Group keys must not be null, and the ordering columns must be unique within a group.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slumpcast.operators.skew import find_hot_keys, skew_join
from slumpcast.tasks import repartition_by_keys
from slumpcast.workspace import materialize

LOOK_BACK_BLOCK_ROWS = 8_192
# Blocks are hash-partitioned, so load is balanced only if there are many more blocks than tasks.
TOTALS_BLOCK_ROWS = 2**16
# Block boundaries are inlined in the query plan. Past this limit, blocks get larger instead.
MAX_BLOCK_BOUNDS = 2**15

Amounts = Mapping[str, Column]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class Percentile:
    """The linearly interpolated ``percent``-th percentile of a column.

    Among ``n`` sorted values it lies at zero-based rank ``(n - 1) * percent / 100``. Ranks are
    compared using integer arithmetic, so a percentile that falls on a value equals it exactly.
    """

    source: str
    percent: float

    @property
    def _share(self) -> Fraction:
        return Fraction(self.percent).limit_denominator(1_000) / 100

    def rank_below(self, n: Column) -> Column:
        """Return the highest rank at or below the percentile among ``n`` sorted values."""
        scaled_rank = (n - 1) * self._share.numerator
        return F.call_function("div", scaled_rank, F.lit(self._share.denominator))

    def neighbours(
        self, value: Column, first_rank: Column, last_rank: Column, n: Column
    ) -> tuple[Column, Column]:
        """Return aggregates for the values bracketing the percentile, given their rank ranges."""
        scaled_rank = (n - 1) * self._share.numerator
        scale = self._share.denominator
        return (
            F.max(F.when(first_rank * scale <= scaled_rank, value)),
            F.min(F.when(last_rank * scale >= scaled_rank, value)),
        )

    def between(self, lower: Column, upper: Column, n: Column) -> Column:
        """Return a struct of the interpolated ``value`` and its bounds ``lower`` and ``upper``."""
        scale = self._share.denominator
        weight = ((n - 1) * self._share.numerator % scale) / scale
        value = lower + (upper - lower) * weight
        return F.struct(
            value.alias("value"), lower.alias("lower"), upper.alias("upper")
        )


class Groups(ABC):
    """Interface for window-style operations over rows grouped by the ``by`` columns."""

    def __init__(self, by: Sequence[str]) -> None:
        self.by = list(by)

    @abstractmethod
    def running_totals(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        cumulative: Amounts,
        overall: Amounts | None = None,
    ) -> DataFrame:
        """Add inclusive running sums of ``cumulative`` and group totals of ``overall``."""

    @abstractmethod
    def look_back(
        self, df: DataFrame, position: str, max_lag: int, columns: WindowColumns
    ) -> DataFrame:
        """Add window columns that read at most ``max_lag`` preceding rows.

        ``position`` must number the rows of a group without gaps.
        """

    @abstractmethod
    def with_percentiles(
        self, df: DataFrame, specs: Mapping[str, Percentile]
    ) -> DataFrame:
        """Add exact percentiles of the group's non-null values; see :meth:`Percentile.between`."""

    @abstractmethod
    def join(self, df: DataFrame, per_group: DataFrame) -> DataFrame:
        """Left join a table that has one row per group."""


class SmallGroups(Groups):
    """Groups that each fit in one task. Any number of operations share a single shuffle."""

    def running_totals(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        cumulative: Amounts,
        overall: Amounts | None = None,
    ) -> DataFrame:
        window = Window.partitionBy(*self.by).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in cumulative.items()
            }
            | {
                name: F.sum(amount).over(full_window)
                for name, amount in (overall or {}).items()
            }
        )

    def look_back(
        self, df: DataFrame, position: str, max_lag: int, columns: WindowColumns
    ) -> DataFrame:
        return df.withColumns(
            dict(columns(Window.partitionBy(*self.by).orderBy(position)))
        )

    def with_percentiles(
        self, df: DataFrame, specs: Mapping[str, Percentile]
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.by)
        rank_cols = {}
        for source in dict.fromkeys(percentile.source for percentile in specs.values()):
            rank_window = group_window.orderBy(F.asc_nulls_last(source))
            full_window = rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            rank_cols[f"_rank_{source}"] = (
                F.row_number().over(rank_window).cast("long") - 1
            )
            rank_cols[f"_n_{source}"] = F.count(source).over(full_window)

        def compute_percentile(percentile: Percentile) -> Column:
            rank = F.col(f"_rank_{percentile.source}")
            n = F.col(f"_n_{percentile.source}")
            lower, upper = percentile.neighbours(
                F.col(percentile.source), rank, rank, n
            )
            return percentile.between(
                lower.over(group_window), upper.over(group_window), n
            )

        percentile_cols = {
            name: compute_percentile(percentile) for name, percentile in specs.items()
        }
        return df.withColumns(rank_cols).withColumns(percentile_cols).drop(*rank_cols)

    def join(self, df: DataFrame, per_group: DataFrame) -> DataFrame:
        """Use a shuffle hash join, since a sort-merge join would also sort all of ``df``."""
        return df.join(per_group.hint("shuffle_hash"), self.by, "left")


class LargeGroups(Groups):
    """Groups of any size, split into contiguous blocks that are processed in parallel.

    With no ``by`` columns, running totals and look-backs cover the whole table. If ``rows`` is
    given, look-back parallelism scales with that row count; otherwise Spark sizes partitions by
    bytes.
    """

    def __init__(self, by: Sequence[str], rows: int = 0) -> None:
        super().__init__(by)
        self.rows = rows

    def running_totals(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        cumulative: Amounts,
        overall: Amounts | None = None,
    ) -> DataFrame:
        """Sum within each block, then add the preceding blocks' total. Rows are shuffled once."""
        overall = overall or {}
        materialized_df = materialize(df.withColumn("_all", F.lit(0)))
        group_keys = self.by or ["_all"]
        block_id = _compute_block_id(materialized_df, [*self.by, *order_by])
        if block_id is None:
            return (
                SmallGroups(group_keys)
                .running_totals(materialized_df, order_by, cumulative, overall)
                .drop("_all")
            )
        with_block_id = materialized_df.withColumn("_block", block_id)
        block_groups = SmallGroups([*group_keys, "_block"])

        block_sums = with_block_id.groupBy(*block_groups.by).agg(
            *(
                F.sum(amount).alias(name)
                for name, amount in {**cumulative, **overall}.items()
            )
        )
        # This window processes only one row per block.
        block_window = Window.partitionBy(*group_keys).orderBy("_block")
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        block_offsets = block_sums.select(
            *block_groups.by,
            *(
                F.sum(name).over(preceding_window).alias(f"_carry_{name}")
                for name in cumulative
            ),
            *(F.sum(name).over(full_window).alias(name) for name in overall),
        )

        def add_block_offset(name: str) -> Column:
            local_sum = F.col(name)
            offset = F.col(f"_carry_{name}")
            return F.coalesce(local_sum + offset, local_sum, offset)

        repartitioned = repartition_by_keys(
            with_block_id, block_groups.by, materialized_df.count()
        )
        local_totals = block_groups.running_totals(
            block_groups.join(repartitioned, block_offsets), order_by, cumulative
        )
        return local_totals.select(
            *df.columns,
            *(add_block_offset(name).alias(name) for name in cumulative),
            *overall,
        )

    def look_back(
        self, df: DataFrame, position: str, max_lag: int, columns: WindowColumns
    ) -> DataFrame:
        """Evaluate the window on blocks overlapping by ``max_lag`` rows, then drop the overlap."""

        def get_block_id(row_position: Column) -> Column:
            return F.floor(row_position / LOOK_BACK_BLOCK_ROWS)

        source_block = get_block_id(F.col(position))
        last_block = get_block_id(F.col(position) + max_lag)
        with_overlap = df.withColumn(
            "_block", F.explode(F.sequence(source_block, last_block))
        )
        block_groups = SmallGroups([*self.by, "_block"])
        windowed = block_groups.look_back(
            repartition_by_keys(with_overlap, block_groups.by, self.rows),
            position,
            max_lag,
            columns,
        )
        return windowed.filter(F.col("_block") == source_block).drop("_block")

    def percentiles(self, df: DataFrame, specs: Mapping[str, Percentile]) -> DataFrame:
        """Return one row per group with its exact percentiles.

        Values are pre-aggregated into counts before the shuffle. A running total of those counts
        then gives the rank range of each distinct value.
        """
        sources = list(
            dict.fromkeys(percentile.source for percentile in specs.values())
        )
        values = df.select(
            *self.by, F.posexplode(F.array(*sources)).alias("_source", "_value")
        )
        ranked = rank_distinct_values(values, [*self.by, "_source"], "_value")

        def compute_percentile(percentile: Percentile) -> Column:
            matches_source = F.col("_source") == sources.index(percentile.source)
            value = F.when(matches_source, F.col("_value"))
            n = F.when(matches_source, F.col("n"))
            lower, upper = percentile.neighbours(
                value, F.col("first_rank"), F.col("last_rank"), n
            )
            return percentile.between(lower, upper, F.max(n))

        return ranked.groupBy(*self.by).agg(
            *(
                compute_percentile(percentile).alias(name)
                for name, percentile in specs.items()
            )
        )

    def with_percentiles(
        self, df: DataFrame, specs: Mapping[str, Percentile]
    ) -> DataFrame:
        materialized_df = materialize(df)
        return skew_join(
            materialized_df, self.percentiles(materialized_df, specs), self.by
        )

    def join(self, df: DataFrame, per_group: DataFrame) -> DataFrame:
        """Join the matching ``per_group`` rows, usually by broadcast since large groups are few."""
        matched = per_group.join(df.select(*self.by).distinct(), self.by, "left_semi")
        return skew_join(df, matched, self.by)


def _compute_block_id(materialized_df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a block id that is non-decreasing in ``keys``, or ``None`` for a single block.

    Boundaries are sampled once and looked up by binary search, so a row's block id is stable
    across passes and task retries.
    """
    key = F.struct(*keys)
    sampled = materialized_df.sample(1 / TOTALS_BLOCK_ROWS, seed=0).select(
        key.alias("key")
    )
    boundary_rows = (
        sampled.orderBy(F.xxhash64("key"))
        .select(F.to_json("key"))
        .take(MAX_BLOCK_BOUNDS)
    )
    if not boundary_rows:
        return None
    bounds_json = F.lit(f"[{','.join(row[0] for row in boundary_rows)}]")
    bounds = F.sort_array(
        F.from_json(bounds_json, ArrayType(sampled.schema["key"].dataType))
    )

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(key >= F.get(bounds, index + step - 1), index + step).otherwise(
            index
        )

    steps = [2**bit for bit in reversed(range(len(boundary_rows).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance_search)


def rank_distinct_values(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its rank range.

    ``first_rank`` and ``last_rank`` are the zero-based positions of the value's first and last
    occurrence among the group's ``n`` sorted values.
    """
    non_null = df.filter(F.col(value).isNotNull())
    value_counts = non_null.groupBy(*by, value).agg(F.count("*").alias("_copies"))
    count = F.col("_copies")
    running_count = F.col("_through")
    with_totals = LargeGroups(by).running_totals(
        value_counts, [value], {"_through": count}, {"n": count}
    )
    return with_totals.select(
        *by,
        value,
        (running_count - count).alias("first_rank"),
        (running_count - 1).alias("last_rank"),
        "n",
    )


def collect_percentiles(
    df: DataFrame, value: str, percents: Sequence[float]
) -> list[float | None]:
    """Collect exact percentiles of a whole column; they are ``None`` if it has only nulls."""
    specs = {
        f"p{index}": Percentile(value, percent)
        for index, percent in enumerate(percents)
    }
    return [
        result.value for result in LargeGroups(by=[]).percentiles(df, specs).first()
    ]


def apply_with_skew_handling(
    df: DataFrame, by: Sequence[str], compute: Callable[[DataFrame, Groups], DataFrame]
) -> DataFrame:
    """Run ``compute`` on all groups, using blocks for hot keys and plain windows for the rest.

    ``df`` is read more than once and should be materialized.
    """
    hot_keys = find_hot_keys(df, by)
    regular_df = df if hot_keys is None else df.join(hot_keys, list(by), "left_anti")
    regular_result = compute(
        repartition_by_keys(regular_df, by, df.count()), SmallGroups(by)
    )
    if hot_keys is None:
        return regular_result
    skewed_df = df.join(hot_keys, list(by), "left_semi")
    skewed_result = compute(skewed_df, LargeGroups(by, skewed_df.count()))
    return regular_result.unionByName(skewed_result)
