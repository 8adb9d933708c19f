"""Opponent-adjusted rates from a joint ridge regression on entity and opponent effects.

Within a period, an event's outcome is modelled as the period mean plus an entity effect plus an
opponent effect, with an L2 penalty on all effects. Entity effects have a closed form given the
opponent effects. Eliminating them leaves a symmetric positive definite system in the opponent
effects, which the conjugate gradient method solves in a few iterations. Each iteration makes two
passes over the matchups without shuffling them. All periods are solved together, and only a few
aggregates per period are collected to the driver.

To keep each pass cheap, entities and opponents get numeric surrogate keys and their matchups are
stored as adjacency lists. A pass then joins once per member instead of once per matchup, and
avoids string comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from slumpcast.functions import all_present, map_codes
from slumpcast.operators.aggregate import aggregate, collect_period_stats
from slumpcast.operators.shape import project, union_by_name
from slumpcast.operators.skew import fits_broadcast, repeated_lookups
from slumpcast.tasks import materialize_in_small_tasks
from slumpcast.workspace import materialize

TOLERANCE = 1e-9
MAX_ITERATIONS = 200
MAX_HASH_ATTEMPTS = 20
# Members with more events than this are split across multiple adjacency lists.
EVENTS_PER_LIST = 2**14
EVENTS_PER_TASK = 2**22


class _Factor(NamedTuple):
    """The entity or opponent factor: its key column, totals and a join to its adjacency lists."""

    role: str
    totals: DataFrame
    with_matchups: Callable[[DataFrame], DataFrame]


def _aggregate_members(events: DataFrame, role: str) -> tuple[DataFrame, Column]:
    """Return totals per period and member, and a collision-free hash key of period and id."""
    aggregations = {"outcome": {"events": "count", "successes": "sum"}}
    totals = materialize(aggregate(events, ["period", role], aggregations))
    for seed in range(MAX_HASH_ATTEMPTS):
        surrogate_key = F.xxhash64(F.lit(seed), "period", F.col(role).cast("string"))
        if totals.groupBy(surrogate_key).count().filter(F.col("count") > 1).isEmpty():
            return totals, surrogate_key
    raise RuntimeError(f"could not give every {role} a number of its own")


def _build_adjacency_lists(
    matchups: DataFrame, totals: DataFrame, role: str, other: str
) -> DataFrame:
    """Materialize each member's ``matchups`` as adjacency lists of bounded length.

    Each partition holds a single period, so it has few distinct ``other`` keys and produces few
    partial sums to shuffle.
    """
    period_stats = collect_period_stats(totals, "period", events=F.sum("events"))
    parallelism = totals.sparkSession.sparkContext.defaultParallelism
    events_per_partition = min(
        EVENTS_PER_TASK,
        1 + sum(row.events for row in period_stats.values()) // parallelism,
    )
    partition_counts = {
        period: max(1, round(row.events / events_per_partition))
        for period, row in period_stats.items()
    }
    partition_offsets = dict(
        zip(partition_counts, accumulate(partition_counts.values(), initial=0))
    )

    num_lists = F.ceil(F.col("events") / EVENTS_PER_LIST)
    hot_keys = totals.filter(num_lists > 1).select(role, num_lists.alias("lists"))
    bucket = F.pmod(F.hash(role, "list"), map_codes("period", partition_counts, "int"))
    return materialize(
        matchups.join(F.broadcast(hot_keys), role, "left")
        .withColumn("list", F.pmod(other, F.coalesce("lists", F.lit(1))))
        .withColumn("task", map_codes("period", partition_offsets, "int") + bucket)
        .drop("lists")
        .repartitionById(sum(partition_counts.values()), "task")
        .groupBy(role, "list", "period", "task")
        .agg(F.collect_list(F.struct(other, "events")).alias("matchups"))
        .select("period", role, "matchups")
    )


@contextmanager
def _open_factor(
    matchups: DataFrame, totals: DataFrame, role: str, other: str
) -> Iterator[_Factor]:
    can_broadcast = fits_broadcast(totals.select(role, "events"))
    with repeated_lookups(
        _build_adjacency_lists(matchups, totals, role, other), [role], can_broadcast
    ) as join:
        yield _Factor(role, totals, join)


def _sum_by(df: DataFrame, key: list[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in df.columns if name not in key]
    return df.groupBy(*key).agg(*sums)


def _lookup_by_period(values: Mapping[int, float]) -> Column:
    return map_codes("period", values, "double")


def _sum_neighbour_values(
    factor: _Factor, source_df: DataFrame, value: Column, target_df: DataFrame
) -> DataFrame:
    """Add ``met`` to ``target_df``: the event-weighted sum of its neighbours' ``value``."""
    key = [
        name for name in ("period", "entity", "opponent") if name in target_df.columns
    ]
    values = source_df.select(factor.role, value.alias("value"))
    edges = factor.with_matchups(values).select("period", "value", F.inline("matchups"))
    contributions = edges.select(*key, (F.col("events") * F.col("value")).alias("met"))
    return _sum_by(union_by_name([target_df, _sum_by(contributions, key)]), key)


def _compute_cg_coefficients(sums: Row) -> tuple[float, float]:
    """Return the conjugate gradient step size (alpha) and direction update coefficient (beta)."""
    if sums.norm <= 0 or sums.curvature <= 0:
        return 0.0, 0.0
    alpha = sums.norm / sums.curvature
    next_norm = sums.norm - 2 * alpha * sums.overlap + alpha * alpha * sums.product_norm
    return alpha, max(next_norm, 0.0) / sums.norm


def _solve_opponent_effects(
    entities: _Factor, opponents: _Factor, excess_successes: Column, penalty: float
) -> DataFrame:
    """Solve for each opponent's ``effect``, with events plus penalty as diagonal preconditioner."""
    weight = F.col("events") + penalty
    neighbour_sum = F.col("met")
    effect = F.col("effect")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = weight * direction - neighbour_sum
    cg_aggregates = {
        "norm": F.sum(residual * residual / weight),
        "curvature": F.sum(direction * matvec),
        "overlap": F.sum(residual * matvec / weight),
        "product_norm": F.sum(matvec * matvec / weight),
        # The bound holds because the system is diagonally dominant by at least the penalty.
        "error_bound": F.max(F.abs(residual)) / penalty,
    }

    def update_state(
        df: DataFrame, new_effect: Column, new_residual: Column, momentum: Column
    ) -> DataFrame:
        updates = {
            "effect": new_effect,
            "residual": new_residual,
            "direction": new_residual / weight + momentum,
        }
        return df.select(
            "period", "opponent", "events", *(v.alias(n) for n, v in updates.items())
        )

    initial_sums = _sum_neighbour_values(
        entities, entities.totals, excess_successes / weight, opponents.totals
    )
    state = update_state(
        materialize(initial_sums),
        F.lit(0.0),
        excess_successes - neighbour_sum,
        F.lit(0.0),
    )
    for _ in range(MAX_ITERATIONS):
        entity_sums = _sum_neighbour_values(
            opponents, state, direction, entities.totals
        )
        state = materialize(
            _sum_neighbour_values(entities, entity_sums, neighbour_sum / weight, state)
        )
        period_stats = collect_period_stats(state, "period", **cg_aggregates)
        alphas, betas = zip(*map(_compute_cg_coefficients, period_stats.values()))
        alpha = _lookup_by_period(dict(zip(period_stats, alphas)))
        beta = _lookup_by_period(dict(zip(period_stats, betas)))
        new_residual = residual - alpha * matvec
        state = update_state(
            state, effect + alpha * direction, new_residual, beta * direction
        )
        if all(stats.error_bound <= TOLERANCE for stats in period_stats.values()):
            return state
    raise RuntimeError(f"opponent effects did not converge in {MAX_ITERATIONS} steps")


def compute_opponent_adjusted_rates(
    events: DataFrame,
    period: str,
    entity: str,
    opponent: str,
    outcome: str,
    penalty: float,
) -> DataFrame:
    """Return ``events``, ``raw_rate`` and ``adjusted_rate`` for each period and entity.

    The adjusted rate is the period mean plus the entity effect. ``penalty`` acts like that many
    extra events at the mean, shrinking small-sample rates towards it.
    ``events`` is read three times.
    """
    if penalty <= 0:
        raise ValueError("the effects are unique only under a positive penalty")
    key_aliases = {period: "period", entity: "entity", opponent: "opponent"}
    aliases = key_aliases | {outcome: "outcome"}
    valid_events = project(
        events.filter(all_present(list(key_aliases))), list(aliases), aliases
    )
    totals, entity_key = _aggregate_members(valid_events, "entity")
    period_rates = collect_period_stats(
        totals, "period", rate=F.sum("successes") / F.sum("events")
    )
    entity_stats = totals
    adjusted_rate = F.lit(None).cast("double")
    if period_rates:
        opponent_totals, opponent_key = _aggregate_members(valid_events, "opponent")
        keyed_events = valid_events.withColumns(
            {"entity": entity_key, "opponent": opponent_key}
        )
        pair_counts = aggregate(
            keyed_events, list(key_aliases.values()), {"outcome": {"events": "count"}}
        )
        matchups = materialize_in_small_tasks(pair_counts)
        period_mean = _lookup_by_period(
            {value: row.rate for value, row in period_rates.items()}
        )
        excess_successes = F.col("successes") - period_mean * F.col("events")
        entity_totals = totals.withColumn("entity", entity_key)
        opponent_totals = opponent_totals.withColumn("opponent", opponent_key)
        with (
            _open_factor(matchups, entity_totals, "entity", "opponent") as entities,
            _open_factor(matchups, opponent_totals, "opponent", "entity") as opponents,
        ):
            effects = _solve_opponent_effects(
                entities, opponents, excess_successes, penalty
            )
            effect_sums = materialize(
                _sum_neighbour_values(
                    opponents, effects, F.col("effect"), entity_totals
                )
            )
        effect_sums = effect_sums.select(F.col("entity").alias("number"), "met")
        entity_stats = totals.withColumn("number", entity_key).join(
            effect_sums, "number"
        )
        adjusted_rate = period_mean + (excess_successes - F.col("met")) / (
            F.col("events") + penalty
        )
    rates = {
        "raw_rate": F.col("successes") / F.col("events"),
        "adjusted_rate": adjusted_rate,
    }
    output_cols = ["period", "entity", "events", *rates]
    return project(
        entity_stats.withColumns(rates),
        output_cols,
        {"period": period, "entity": entity},
    )
