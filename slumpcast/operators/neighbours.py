"""Exact k-nearest-neighbour search for low-dimensional points with integer coordinates.

Points are joined to candidates by grid cell. A query is resolved once it has enough neighbours
within its radius; the rest are retried with double the radius and cell size. Dense regions thus
resolve in small cells, and only points in sparse regions need a large radius.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slumpcast.functions import all_present
from slumpcast.operators.aggregate import distinct_keys
from slumpcast.operators.skew import skew_join
from slumpcast.workspace import materialize

DISTANCE = "squared_distance"
INITIAL_RADIUS = 2
# At or below this many pending queries, finish with one brute-force pass over all candidates.
LAST_SEARCHES = 256


def find_nearest_neighbours(
    points: DataFrame,
    candidates: DataFrame,
    axes: Sequence[str],
    tiebreakers: Sequence[str],
    count: int,
) -> DataFrame:
    """Return up to ``count`` nearest candidates for each distinct point.

    Ties in distance are broken by the ``tiebreakers`` columns, which must uniquely identify a
    candidate. The result has the point's ``axes``, the candidate's other columns and ``DISTANCE``.
    Rows with a null coordinate are ignored.
    """
    # Among candidates with identical coordinates, only the first ``count`` can be selected.
    pruned = top_n_per_group(
        candidates.filter(all_present(axes)), axes, tiebreakers, count
    ).drop("place")
    # The join fans out, so set the partition count to stop Spark coalescing into a few tasks.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = pruned.repartition(num_partitions, *tiebreakers)
    candidate_pool = materialize(
        repartitioned.withColumnsRenamed({axis: f"_at_{axis}" for axis in axes})
    )
    output_cols = [*axes, *candidates.drop(*axes).columns, DISTANCE]
    required_count = min(count, candidate_pool.count())
    pending = materialize(distinct_keys(points, axes))
    resolved = []
    radius = INITIAL_RADIUS

    def select_nearest(pairs: DataFrame) -> DataFrame:
        return top_n_per_group(
            pairs.select(*output_cols), axes, [DISTANCE, *tiebreakers], count
        ).drop("place")

    while required_count and pending.count() > LAST_SEARCHES:
        neighbours = select_nearest(
            _join_within_radius(pending, candidate_pool, axes, radius)
        )
        with_counts = neighbours.withColumn(
            "_found", F.count("*").over(Window.partitionBy(*axes))
        )
        resolved.append(
            materialize(
                with_counts.filter(F.col("_found") == required_count).drop("_found")
            )
        )
        pending = materialize(pending.join(resolved[-1], list(axes), "left_anti"))
        radius *= 2
    remaining = select_nearest(
        _join_within_radius(pending, candidate_pool, axes, radius=None)
    )
    return reduce(DataFrame.unionByName, resolved, remaining)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return each group's top rows with their rank as ``place``. Spark prunes before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def _join_within_radius(
    points: DataFrame, candidates: DataFrame, axes: Sequence[str], radius: int | None
) -> DataFrame:
    """Join points to candidates within ``radius``; ``None`` uses one cell and returns all pairs.

    The cell width equals the search diameter, so each query overlaps two cells per axis.
    """

    def cell_index(coordinate: Column, direction: int = 0) -> Column:
        return (
            F.floor((coordinate + direction * radius) / (2 * radius))
            if radius
            else F.lit(0)
        )

    cell_cols = {f"_cell_{axis}": axis for axis in axes}
    for name, axis in cell_cols.items():
        overlapping_cells = F.sequence(
            cell_index(F.col(axis), -1), cell_index(F.col(axis), 1)
        )
        points = points.withColumn(name, F.explode(overlapping_cells))
    candidate_cells = {
        name: cell_index(F.col(f"_at_{axis}")) for name, axis in cell_cols.items()
    }
    joined = skew_join(
        candidates.withColumns(candidate_cells), points, list(cell_cols), "inner"
    )
    deltas = [F.col(axis).cast("long") - F.col(f"_at_{axis}") for axis in axes]
    pairs = joined.withColumn(DISTANCE, sum(delta * delta for delta in deltas))
    return pairs.filter(F.col(DISTANCE) <= radius**2) if radius else pairs
