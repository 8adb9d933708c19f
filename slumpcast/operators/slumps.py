"""Slumps and streaks: runs of sessions whose running mean is in a tail of its own series.

Input rows are first summed by entity and session, and rows with a null key are dropped. Null
metrics are treated as 0. Input that comes directly from an aggregation needs no extra shuffle;
for materialized session totals, pass ``summed=True`` to skip the aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slumpcast.functions import map_codes, ratio
from slumpcast.operators import runs
from slumpcast.operators.aggregate import aggregate_by_session
from slumpcast.operators.groups import Groups, SmallGroups, apply_with_skew_handling
from slumpcast.operators.runs import IS_LAST, POSITION
from slumpcast.spec import Mode, Panel, Rule, mean_column, get_rule_metrics
from slumpcast.tasks import repartition_by_keys, materialize_in_small_tasks

SOURCE_ROWS = "source_rows"

SeriesSteps = Callable[[DataFrame, Groups], DataFrame]
TableStep = Callable[[DataFrame, int], DataFrame]


def apply_with_running_means(
    sessions: DataFrame,
    panel: Panel,
    metrics: Sequence[str],
    transform: SeriesSteps,
    mode: Mode | str = Mode.ENTITY,
    summed: bool = False,
    finish: TableStep | None = None,
) -> DataFrame:
    """Add running means to every series, regardless of length, then apply ``transform``.

    ``finish`` is an optional final step across all series. It also receives the session count.
    """
    if unknown := sorted(set(metrics) - (set(sessions.columns) - set(panel.keys))):
        raise ValueError(f"unknown metrics {unknown}; the table has {sessions.columns}")
    if not summed:
        sessions = aggregate_by_session(
            sessions, panel, {name: {name: "sum"} for name in metrics}
        )
    sessions = sessions.select(*panel.keys, *metrics).fillna(0, subset=list(metrics))
    sessions = materialize_in_small_tasks(sessions)
    is_literal_mode = Mode(mode) is Mode.LITERAL
    offsets = (
        runs.compute_series_offsets(sessions, panel, metrics)
        if is_literal_mode
        else None
    )

    def process_series(df: DataFrame, series: Groups) -> DataFrame:
        return transform(
            runs.expanding_means(df, series, panel.order, metrics, offsets), series
        )

    # With at most one session per day, series length is bounded, so no skew handling is needed.
    if panel.session is None:
        repartitioned = repartition_by_keys(sessions, panel.series, sessions.count())
        by_series = process_series(repartitioned, SmallGroups(panel.series))
    else:
        by_series = apply_with_skew_handling(sessions, panel.series, process_series)
    return by_series if finish is None else finish(by_series, sessions.count())


def _flag_sessions(
    sessions: DataFrame,
    panel: Panel,
    rules: Sequence[Rule],
    mode: Mode,
    *extra_steps: Callable,
    summed: bool = False,
    totals: Sequence[str] = (),
    finish: TableStep | None = None,
) -> DataFrame:
    """Flag the sessions by ``rules`` and apply ``extra_steps`` from the runs module."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "give at least one rule, and no two for the same metric and kind"
        )

    def apply_steps(df: DataFrame, series: Groups) -> DataFrame:
        for step in (runs.flag_tails, *extra_steps):
            df = step(df, series, rules)
        return df

    return apply_with_running_means(
        sessions,
        panel,
        [*get_rule_metrics(rules), *totals],
        apply_steps,
        mode,
        summed,
        finish,
    )


def assign_run_ids(
    sessions: DataFrame,
    panel: Panel,
    rules: Sequence[Rule],
    mode: Mode | str,
    summed: bool = False,
) -> DataFrame:
    """Return every session with its run ids and all intermediate columns from the runs module."""

    def assign_global_ids(flagged: DataFrame, row_count: int) -> DataFrame:
        return runs.literal_run_ids(flagged, rules, row_count)

    if Mode(mode) is Mode.LITERAL:
        return _flag_sessions(
            sessions,
            panel,
            rules,
            Mode.LITERAL,
            summed=summed,
            finish=assign_global_ids,
        )
    steps = (runs.run_starts, runs.run_ids)
    return _flag_sessions(sessions, panel, rules, Mode.ENTITY, *steps, summed=summed)


def assign_literal_run_ids_by_series(
    sessions: DataFrame, panel: Panel, rules: Sequence[Rule], summed: bool = False
) -> DataFrame:
    """Assign ids like :func:`assign_run_ids` in literal mode, omitting each series' leading run."""
    return _flag_sessions(
        sessions, panel, rules, Mode.LITERAL, runs.literal_ids_within, summed=summed
    )


def slump_detail(
    sessions: DataFrame,
    panel: Panel,
    rules: Sequence[Rule],
    mode: Mode | str = Mode.ENTITY,
) -> DataFrame:
    """Return each session's position and, per rule, metric, mean, threshold, flag and run id."""
    output_cols = [
        name
        for r in rules
        for name in (r.metric, r.mean, r.threshold, r.flag, r.run_id)
    ]
    with_run_ids = assign_run_ids(sessions, panel, rules, mode)
    return with_run_ids.select(*panel.keys, POSITION, *dict.fromkeys(output_cols))


def slump_features(
    sessions: DataFrame,
    panel: Panel,
    rules: Sequence[Rule],
    mode: Mode | str = Mode.ENTITY,
    summed: bool = False,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series with metric totals and each rule's run count, days and mean length.

    ``totals`` lists additional columns to sum that are not used by any rule.
    """
    if Mode(mode) is Mode.LITERAL:
        mark_runs = runs.literal_ids_within
        summarise = runs.literal_run_summary
    else:
        mark_runs = runs.run_starts
        summarise = runs.run_summary
    flagged = _flag_sessions(
        sessions, panel, rules, Mode(mode), mark_runs, summed=summed, totals=totals
    )
    return summarise(
        flagged, panel.series, rules, *(F.sum(name).alias(name) for name in totals)
    )


def slump_features_from_events(
    events: DataFrame, panel: Panel, rules: Sequence[Rule], *modes: Mode | str
) -> DataFrame:
    """Compute :func:`slump_features` from raw events, adding source row and session counts.

    Returns one row per series and ``mode``, defaulting to entity mode. ``events`` is read once.
    """
    agg_spec = {name: {name: "sum"} for name in [*get_rule_metrics(rules), SOURCE_ROWS]}
    session_totals = aggregate_by_session(
        events.withColumn(SOURCE_ROWS, F.lit(1)), panel, agg_spec
    )
    materialized = materialize_in_small_tasks(session_totals).withColumn(
        "sessions", F.lit(1)
    )

    def compute_features(mode: Mode | str) -> DataFrame:
        count_cols = [SOURCE_ROWS, "sessions"]
        features = slump_features(
            materialized, panel, rules, mode, summed=True, totals=count_cols
        )
        return features.select(F.lit(Mode(mode).value).alias("mode"), "*")

    return reduce(DataFrame.unionByName, map(compute_features, modes or [Mode.ENTITY]))


def compare_modes(
    sessions: DataFrame, panel: Panel, rules: Sequence[Rule]
) -> DataFrame:
    """Count each mode's runs and days, and the series where both agree, per period and metric."""
    agg_spec = {name: {name: "sum"} for name in get_rule_metrics(rules)}
    session_totals = materialize_in_small_tasks(
        aggregate_by_session(sessions, panel, agg_spec)
    )

    def count_runs(mode: Mode) -> DataFrame:
        def build_rule_struct(rule: Rule) -> Column:
            run_count, run_days, _ = map(F.col, rule.features)
            metric = F.lit(rule.metric).alias("metric")
            return F.struct(
                metric, run_count.alias(f"{mode}_count"), run_days.alias(f"{mode}_days")
            )

        features = slump_features(session_totals, panel, rules, mode, summed=True)
        return features.select(
            *panel.series, F.inline(F.array(*map(build_rule_struct, rules)))
        )

    joined = count_runs(Mode.ENTITY).join(
        count_runs(Mode.LITERAL), [*panel.series, "metric"]
    )
    modes_agree = F.array("entity_count", "entity_days") == F.array(
        "literal_count", "literal_days"
    )
    sum_cols = [f"{mode}_{measure}" for measure in ("count", "days") for mode in Mode]
    return joined.groupBy(panel.period, "metric").agg(
        F.count("*").alias("series"),
        F.count_if(modes_agree).alias("agreeing"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def rate_profiles(
    sessions: DataFrame, panel: Panel, rules: Sequence[Rule]
) -> DataFrame:
    """Return each series' session count and per-session rates of each metric and rule's runs."""
    flagged = _flag_sessions(sessions, panel, rules, Mode.ENTITY, runs.run_starts)
    return flagged.groupBy(*panel.series).agg(
        F.count("*").alias("sessions"),
        *(F.avg(metric).alias(f"{metric}_rate") for metric in get_rule_metrics(rules)),
        *(F.avg(rule.start).alias(f"{rule.name}_rate") for rule in rules),
    )


def unpivot_detail_by_rule(
    detail: DataFrame, id_cols: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Unpivot per-rule slump columns into one row per session and rule, with a common schema."""

    def build_rule_struct(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.metric).alias("metric"),
            F.lit(rule.kind).alias("kind"),
            F.col(rule.metric).alias("value"),
            F.col(rule.mean).alias("stdt"),
            F.col(rule.threshold).alias("threshold"),
            F.col(rule.flag).alias("in_slump"),
            F.col(rule.run_id).alias("slump_id"),
        )

    return detail.select(*id_cols, F.inline(F.array(*map(build_rule_struct, rules))))


def slump_spells(sessions: DataFrame, panel: Panel, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per run with its rule, id, start and end dates, length and metric total."""
    with_run_ids = assign_run_ids(sessions, panel, rules, Mode.ENTITY)
    by_rule = unpivot_detail_by_rule(
        with_run_ids, [*panel.keys, POSITION, IS_LAST], rules
    )
    run_sessions = by_rule.filter(F.col("in_slump") == 1)
    return run_sessions.groupBy(*panel.series, "metric", "kind", "slump_id").agg(
        F.min_by(panel.order[-1], POSITION).alias("start_session"),
        F.min(panel.date).alias("start_date"),
        F.max(panel.date).alias("end_date"),
        F.count("*").alias("sessions"),
        F.sum("value").alias("metric_total"),
        F.bool_or(IS_LAST).alias("ends_period"),
    )


def longest_spells(spells: DataFrame, panel: Panel, top_n: int) -> DataFrame:
    """Return the ``top_n`` longest runs per period and rule, with their rank as ``place``.

    Ties are broken by entity and time. Spark applies the rank limit per task before shuffling.
    """
    rank_window = Window.partitionBy(panel.period, "metric", "kind").orderBy(
        F.desc("sessions"), panel.entity, "slump_id"
    )
    return spells.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )


def threshold_sweep(
    sessions: DataFrame,
    panel: Panel,
    rules: Sequence[Rule],
    tail_percents: Sequence[int],
) -> DataFrame:
    """Return run counts and lengths for each tail percentage, per period and metric."""
    tail_by_kind = {f"tail{tail}": tail for tail in tail_percents}
    rule_variants = [
        replace(
            rule, percentile=tail if rule.direction == "low" else 100 - tail, kind=kind
        )
        for rule in rules
        for kind, tail in tail_by_kind.items()
    ]
    tail = map_codes("kind", tail_by_kind, "int").alias("tail")
    return (
        slump_spells(sessions, panel, rule_variants)
        .groupBy(panel.period, "metric", tail)
        .agg(
            F.count("*").alias("slump_count"),
            F.sum("sessions").alias("slump_days"),
            ratio(F.sum("sessions"), F.count("*")).alias("slump_avg_len"),
            F.max("sessions").alias("longest"),
        )
    )


def current_slumps(
    sessions: DataFrame, panel: Panel, rules: Sequence[Rule], summed: bool = False
) -> DataFrame:
    """Return the slump status of each series as of its latest session.

    Includes each rule's mean, threshold and active run length, which is 0 if no run is active.
    """
    series_length = F.max(POSITION)
    agg_exprs = [
        series_length.alias("sessions"),
        F.max_by(panel.order[-1], POSITION).alias("last_session"),
    ]
    for rule in rules:
        last_unflagged = F.max(
            F.when(F.col(rule.flag) == 0, F.col(POSITION)).otherwise(0)
        )
        agg_exprs += [
            F.max_by(rule.mean, POSITION).alias(rule.mean),
            F.max(rule.threshold).alias(f"{rule.metric}_threshold"),
            (series_length - last_unflagged).alias(f"{rule.name}_sessions"),
        ]
    flagged = _flag_sessions(sessions, panel, rules, Mode.ENTITY, summed=summed)
    return flagged.groupBy(*panel.series).agg(*agg_exprs)


def rolling_form(
    sessions: DataFrame, panel: Panel, metrics: Sequence[str], span: int
) -> DataFrame:
    """Return each metric's running mean, ``span``-session rolling mean and their ratio per session.

    The rolling mean and ratio are null until a series has ``span`` sessions.
    """

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - span, Window.currentRow)
        is_full_window = F.col(POSITION) >= span
        return {
            f"_recent_{name}": F.when(is_full_window, F.sum(name).over(frame) / span)
            for name in metrics
        }

    def add_rolling_means(df: DataFrame, series: Groups) -> DataFrame:
        return series.look_back(df, POSITION, span - 1, build_rolling_means)

    output_cols = []
    for name in metrics:
        running_mean = F.col(mean_column(name))
        rolling_mean = F.col(f"_recent_{name}")
        form = ratio(rolling_mean, running_mean)
        output_cols += [
            running_mean,
            rolling_mean.alias(f"{name}_rolling{span}"),
            form.alias(f"{name}_form"),
        ]
    return apply_with_running_means(sessions, panel, metrics, add_rolling_means).select(
        *panel.keys, *output_cols
    )
