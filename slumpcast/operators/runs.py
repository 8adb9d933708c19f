"""Run detection steps for a series of sessions: running means, tail flags, run starts and ids.

Each step processes all metrics at once and supports series of any length through the given
:class:`~slumpcast.operators.groups.Groups`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from slumpcast.functions import flag_where, ratio
from slumpcast.operators.groups import Groups, LargeGroups, Percentile
from slumpcast.operators.joins import fail_on_fanout
from slumpcast.spec import Panel, Rule, mean_column, get_rule_metrics

# 1-based index of a session in the sequence that its running mean covers.
POSITION = "increment_index"
# Whether a session is the first or last of its series.
IS_FIRST = "is_first_session"
IS_LAST = "is_last_session"
# 0-based index of a series in the global ordering.
SERIES_NUMBER = "series_number"


def compute_series_offsets(
    sessions: DataFrame, panel: Panel, metrics: Sequence[str]
) -> DataFrame:
    """Return each series' index, and the session count and metric totals of all earlier series."""
    agg_exprs = {"_sessions": F.count("*")} | {
        f"_sum_{name}": F.sum(name) for name in metrics
    }
    series_totals = sessions.groupBy(*panel.series).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    increments = {f"{name}_through": F.col(name) for name in agg_exprs}
    offsets = [
        (F.col(f"{name}_through") - F.col(name)).alias(f"{name}_before")
        for name in agg_exprs
    ]
    cumulative = LargeGroups(by=[]).running_totals(
        series_totals, panel.series, increments | {"_nth": F.lit(1)}
    )
    series_number = (F.col("_nth") - 1).alias(SERIES_NUMBER)
    return cumulative.select(
        *panel.series,
        series_number,
        F.col("_sessions").alias("_length_alone"),
        *offsets,
    )


def expanding_means(
    sessions: DataFrame,
    series: Groups,
    order_by: Sequence[str],
    metrics: Sequence[str],
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Number the sessions and add each metric's running mean, including the current session.

    With ``offsets`` from :func:`compute_series_offsets`, totals carry over from the previous
    series; the job fails if that join fans out. Each mean is a single division of an exact sum,
    so equal fractions produce equal doubles and compare as ties.
    """
    increments = {"_sessions": F.lit(1)} | {
        f"_sum_{name}": F.col(name) for name in metrics
    }
    df = sessions if offsets is None else series.join(sessions, offsets)
    df = series.running_totals(df, order_by, increments, overall={"_length": F.lit(1)})
    if offsets is not None:
        df = df.filter(
            fail_on_fanout(F.col("_length") > F.col("_length_alone"), series.by)
        )

    def running_total(name: str) -> Column:
        return F.col(name) if offsets is None else F.col(name) + F.col(f"{name}_before")

    position = running_total("_sessions")
    return df.select(
        *sessions.columns,
        *([] if offsets is None else [SERIES_NUMBER]),
        position.alias(POSITION),
        (F.col("_sessions") == 1).alias(IS_FIRST),
        (F.col("_sessions") == F.col("_length")).alias(IS_LAST),
        *(
            (running_total(f"_sum_{name}") / position).alias(mean_column(name))
            for name in metrics
        ),
    )


def flag_tails(means: DataFrame, series: Groups, rules: Sequence[Rule]) -> DataFrame:
    """Add each rule's threshold and flag the sessions at or beyond it.

    No mean lies between the two values a percentile is interpolated from, so comparing against
    the one on the tail's side gives the same result as exact arithmetic.
    """
    percentiles = {
        f"_{rule.threshold}": Percentile(rule.mean, rule.percentile) for rule in rules
    }
    new_cols = {}
    for rule in rules:
        mean = F.col(rule.mean)
        cutoff = F.col(f"_{rule.threshold}")
        in_tail = (
            mean <= cutoff["lower"]
            if rule.direction == "low"
            else mean >= cutoff["upper"]
        )
        new_cols |= {rule.threshold: cutoff["value"], rule.flag: flag_where(in_tail)}
    return (
        series.with_percentiles(means, percentiles)
        .withColumns(new_cols)
        .drop(*percentiles)
    )


def run_starts(flagged: DataFrame, series: Groups, rules: Sequence[Rule]) -> DataFrame:
    """Mark each flagged session that is first in its series or follows an unflagged one."""

    def build_start_flags(window: WindowSpec) -> dict[str, Column]:
        return {
            rule.start: flag_where(
                F.col(rule.flag) > F.lag(rule.flag, 1, 0).over(window)
            )
            for rule in rules
        }

    return series.look_back(flagged, POSITION, 1, build_start_flags)


def run_ids(started: DataFrame, series: Groups, rules: Sequence[Rule]) -> DataFrame:
    """Assign each flagged session a 1-based run id within its series; other sessions get null."""
    with_run_counts = series.running_totals(
        started, [POSITION], {r.run_id: F.col(r.start) for r in rules}
    )
    return with_run_counts.withColumns(
        {
            rule.run_id: F.when(F.col(rule.flag) == 1, F.col(rule.run_id))
            for rule in rules
        }
    )


def literal_run_ids(
    flagged: DataFrame, rules: Sequence[Rule], rows: int = 0
) -> DataFrame:
    """Assign ids to the first two sessions of each run in the global ordering.

    A run starts at a flagged row right after an unflagged one, and its id is that row's position.
    The second row may belong to the next series, where it counts as a separate run start.
    ``rows`` is the row count, if known, and is used to size the tasks.
    """
    return literal_ids_within(flagged, LargeGroups(by=[], rows=rows), rules)


def literal_ids_within(
    flagged: DataFrame, groups: Groups, rules: Sequence[Rule]
) -> DataFrame:
    """Assign :func:`literal_run_ids` to runs that follow an unflagged session in the same group."""

    def build_run_ids(window: WindowSpec) -> dict[str, Column]:
        id_cols = {}
        for rule in rules:
            flag_lag1, flag_lag2 = (
                F.lag(rule.flag, offset).over(window) for offset in (1, 2)
            )
            offset_in_run = F.when(flag_lag1 == 0, 0).when(flag_lag2 == 0, 1)
            id_cols[rule.run_id] = F.when(
                F.col(rule.flag) == 1, F.col(POSITION) - offset_in_run
            )
        return id_cols

    def flag_run_start(run_id: Column) -> Column:
        return flag_where(
            (run_id == F.col(POSITION)) | (run_id.isNotNull() & F.col(IS_FIRST))
        )

    with_run_ids = groups.look_back(flagged, POSITION, 2, build_run_ids)
    return with_run_ids.withColumns(
        {rule.start: flag_run_start(F.col(rule.run_id)) for rule in rules}
    )


def run_summary(
    runs: DataFrame, keys: Sequence[str], rules: Sequence[Rule], *further: Column
) -> DataFrame:
    """Aggregate metric totals and each rule's run count, sessions and mean length per series.

    If a rule has a run id column, only sessions with an id are counted; otherwise all flagged
    sessions are. This is a single aggregation, so there is no join that could fan out.
    """
    available_cols = set(runs.columns)
    agg_exprs = [F.sum(metric).alias(metric) for metric in get_rule_metrics(rules)]
    for rule in rules:
        run_count = F.sum(rule.start)
        run_days = (
            F.count(rule.run_id) if rule.run_id in available_cols else F.sum(rule.flag)
        )
        values = (run_count, run_days, ratio(run_days, run_count))
        agg_exprs += [value.alias(name) for value, name in zip(values, rule.features)]
    return runs.groupBy(*keys).agg(*agg_exprs, *further)


def literal_run_summary(
    alone: DataFrame, keys: Sequence[str], rules: Sequence[Rule], *further: Column
) -> DataFrame:
    """Compute the :func:`run_summary` of :func:`literal_run_ids` from per-series run ids.

    Per-series ids omit only a series' leading run. Its session count is derived from the last
    unflagged position before it, so the cross-series window needs only one row per series.
    """
    position = F.col(POSITION)
    first_position = F.col("_first")
    boundaries = {"_number": F.min(SERIES_NUMBER), "_first": F.min(position)}
    for rule in rules:
        unflagged_position = F.when(F.col(rule.flag) == 0, position)
        boundaries[f"_opening_end_{rule.name}"] = F.coalesce(
            F.min(unflagged_position), F.max(position) + 1
        )
        boundaries[f"_last_break_{rule.name}"] = F.max(unflagged_position)

    def add_leading_run(window: WindowSpec) -> dict[str, Column]:
        features = {}
        for rule in rules:
            last_unflagged = F.max(f"_last_break_{rule.name}").over(
                window.rowsBetween(-2, -1)
            )
            end = F.least(
                F.col(f"_opening_end_{rule.name}"),
                F.coalesce(last_unflagged + 3, first_position),
            )
            run_count, run_days, _ = map(F.col, rule.features)
            run_count = run_count + flag_where(end > first_position)
            run_days = run_days + F.greatest(end - first_position, F.lit(0))
            features |= dict(
                zip(rule.features, (run_count, run_days, ratio(run_days, run_count)))
            )
        return features

    boundary_exprs = [expr.alias(name) for name, expr in boundaries.items()]
    summary = run_summary(alone, keys, rules, *further, *boundary_exprs)
    return (
        LargeGroups(by=[])
        .look_back(summary, "_number", 2, add_leading_run)
        .drop(*boundaries)
    )
