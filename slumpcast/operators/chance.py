"""Per-series permutation test of whether slumps last longer than expected by chance.

The null distribution depends only on how often each value occurs, so each series is reduced to
its value counts and permuted with NumPy in a single task. A series too large for one task is
instead replicated once per permutation and passed to the slump operator, which processes it in
blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slumpcast.operators.aggregate import aggregate_by_session
from slumpcast.operators.groups import (
    Groups,
    LargeGroups,
    Percentile,
    apply_with_skew_handling,
)
from slumpcast.operators.slumps import slump_features
from slumpcast.spec import Panel, Rule, get_rule_metrics
from slumpcast.workspace import materialize

SESSIONS_PER_CHUNK = 2**20
_RULE_COLUMNS = ["metric", "kind"]
_ESTIMATE_COLUMNS = ["expected_avg_len", "p_value"]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_permutation_test(
    sessions: DataFrame,
    panel: Panel,
    rules: Sequence[Rule],
    orders: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Compare ``slump_avg_len`` per series and rule with ``orders`` random session permutations.

    ``expected_avg_len`` is the mean over the permutations. ``p_value`` is the fraction of them
    with at least the observed length; its standard error is at most ``0.5 / sqrt(orders)``. A
    constant series has a ``p_value`` of exactly 1. Permutations are deterministic for a given
    seed, including across task retries.
    """
    if orders < 1:
        raise ValueError(f"orders must be at least 1, not {orders}")
    aggregations = {name: {name: "sum"} for name in get_rule_metrics(rules)}
    session_totals = materialize(
        aggregate_by_session(sessions, panel, aggregations).fillna(
            0, subset=list(aggregations)
        )
    )

    def compare_with_permutations(rows: DataFrame, groups: Groups) -> DataFrame:
        observed = _summarize_runs_by_rule(rows, panel, rules)
        permute = (
            _permute_in_blocks
            if isinstance(groups, LargeGroups)
            else _permute_value_counts
        )
        return permute(rows, observed, panel, rules, orders, seed)

    avg_length = (F.col("days") / F.col("runs")).alias("slump_avg_len")
    results = apply_with_skew_handling(
        session_totals, panel.series, compare_with_permutations
    )
    return results.select(
        *panel.series, *_RULE_COLUMNS, "sessions", avg_length, *_ESTIMATE_COLUMNS
    )


def _build_rule_struct(rule: Rule, **fields: Column) -> Column:
    all_fields = {"metric": F.lit(rule.metric), "kind": F.lit(rule.kind), **fields}
    return F.struct(*(value.alias(name) for name, value in all_fields.items()))


def _summarize_runs_by_rule(
    sessions: DataFrame, panel: Panel, rules: Sequence[Rule]
) -> DataFrame:
    rule_structs = [
        _build_rule_struct(r, runs=F.col(r.features[0]), days=F.col(r.features[1]))
        for r in rules
    ]
    features = slump_features(sessions, panel, rules, summed=True)
    return features.select(*panel.series, F.inline(F.array(*rule_structs)))


def _permute_in_blocks(
    rows: DataFrame,
    observed: DataFrame,
    panel: Panel,
    rules: Sequence[Rule],
    orders: int,
    seed: int,
) -> DataFrame:
    replicated = rows.withColumn(
        "_order", F.explode(F.sequence(F.lit(1), F.lit(orders)))
    ).select(
        panel.period,
        F.struct(panel.entity, "_order").alias("_copy"),
        F.xxhash64(F.lit(seed), "_order", *panel.keys).alias("_draw"),
        F.struct(*panel.order).alias("_session"),
        *get_rule_metrics(rules),
    )
    permuted_runs = _summarize_runs_by_rule(
        replicated, Panel("_copy", panel.period, "_draw", "_session"), rules
    )
    avg_length = F.col("days") / F.col("runs")
    permuted_lengths = permuted_runs.select(
        panel.period, "_copy.*", *_RULE_COLUMNS, avg_length.alias("_drawn")
    )
    session_counts = rows.groupBy(*panel.series).agg(F.count("*").alias("sessions"))
    joined = observed.join(session_counts, panel.series).join(
        permuted_lengths, [*panel.series, *_RULE_COLUMNS]
    )
    return joined.groupBy(*observed.columns, "sessions").agg(
        F.avg("_drawn").alias("expected_avg_len"),
        F.avg((F.col("_drawn") >= avg_length).cast("int")).alias("p_value"),
    )


def _permute_value_counts(
    rows: DataFrame,
    observed: DataFrame,
    panel: Panel,
    rules: Sequence[Rule],
    orders: int,
    seed: int,
) -> DataFrame:
    # Negate the values of upper-tail rules so that every rule can be treated as lower-tail.
    rule_structs, cutoff_rank = [], F.lit(None)
    for rule in rules:
        is_lower_tail = rule.direction == "low"
        sign, tail_percent = (
            (1, rule.percentile) if is_lower_tail else (-1, 100 - rule.percentile)
        )
        rule_structs.append(
            _build_rule_struct(rule, _value=sign * F.col(rule.metric).cast("double"))
        )
        rank = Percentile(rule.metric, tail_percent).rank_below(F.col("sessions"))
        cutoff_rank = F.when(
            F.struct(*_RULE_COLUMNS) == _build_rule_struct(rule), rank
        ).otherwise(cutoff_rank)

    # Value counts are small but expensive to process, so set the partition count explicitly
    # instead of letting Spark derive it from the data size.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*panel.series, *_RULE_COLUMNS]
    value_counts = F.sort_array(F.collect_list(F.struct("_value", "count"))).alias(
        "_tally"
    )
    value_counts_df = (
        rows.select(*panel.series, F.inline(F.array(*rule_structs)))
        .groupBy(*keys, "_value")
        .count()
        .groupBy(*keys)
        .agg(value_counts, F.sum("count").alias("sessions"))
        .withColumns({"_cut": cutoff_rank, "_seed": F.xxhash64(F.lit(seed), *keys)})
        .join(observed, keys)
        .repartition(num_partitions, F.col("_seed"))
    )
    passthrough_schema = value_counts_df.drop("_tally", "_cut", "_seed").schema
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL("expected_avg_len double, p_value double"),
        ]
    )
    return value_counts_df.mapInArrow(
        partial(_estimate_permutation_stats, orders=orders), schema
    )


def _estimate_permutation_stats(
    batches: Iterator[pa.RecordBatch], orders: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        estimates = np.empty((len(_ESTIMATE_COLUMNS), len(batch)))
        inputs = batch.select(["_tally", "_cut", "_seed", "days", "runs"])
        for index, row in enumerate(inputs.to_pylist()):
            values = np.repeat(*zip(*(entry.values() for entry in row["_tally"])))
            lengths = _simulate_run_lengths(
                values, row["_cut"], orders, row["_seed"] % 2**64
            )
            estimates[:, index] = lengths.mean(), np.mean(
                lengths >= row["days"] / row["runs"]
            )
        result = batch.drop_columns(["_tally", "_cut", "_seed"])
        for name, values in zip(_ESTIMATE_COLUMNS, estimates):
            result = result.append_column(name, pa.array(values))
        yield result


def _simulate_run_lengths(
    values: np.ndarray, cutoff_rank: int, orders: int, seed: int
) -> np.ndarray:
    """Return the mean run length for each random permutation of ``values``.

    A run is a sequence of consecutive running means at or below the one ranked ``cutoff_rank``.
    """
    rng, lengths = np.random.default_rng(seed), []
    chunk_size = max(1, SESSIONS_PER_CHUNK // len(values))
    for offset in range(0, orders, chunk_size):
        permuted = rng.permuted(
            np.tile(values, (min(chunk_size, orders - offset), 1)), axis=1
        )
        running_means = permuted.cumsum(axis=1) / np.arange(1, len(values) + 1)
        flagged = (
            running_means
            <= np.partition(running_means, cutoff_rank, axis=1)[:, [cutoff_rank]]
        )
        run_counts = flagged[:, 0] + (flagged[:, 1:] > flagged[:, :-1]).sum(axis=1)
        lengths.append(flagged.sum(axis=1) / run_counts)
    return np.concatenate(lengths)
