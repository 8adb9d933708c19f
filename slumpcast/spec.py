"""Specifications for panel data, slump detection rules and forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from numbers import Real


@dataclass(frozen=True)
class Panel:
    """Key columns of a panel dataset, which tracks many entities over time.

    Attributes:
        entity: the entity identifier, such as a batter or a supplier.
        period: the time span of one series, such as a season or a month. Forecasts require years.
        date: the session date.
        session: identifies and orders sessions on the same date, such as the games of a
            double-header. Omit it when there is one session per day.
    """

    entity: str
    period: str
    date: str
    session: str | None = None

    @property
    def series(self) -> list[str]:
        """Columns that identify a series: one entity's sessions in one period."""
        return [self.period, self.entity]

    @property
    def order(self) -> list[str]:
        """Columns that sort a series chronologically."""
        return [self.date, self.session] if self.session else [self.date]

    @property
    def keys(self) -> list[str]:
        """Columns that uniquely identify one session of one entity."""
        return self.series + self.order


class Mode(StrEnum):
    """The scope over which running means and slump runs are computed.

    ``ENTITY``: each series is processed independently, and runs count at their full length.

    ``LITERAL``: the sorted table is treated as a single sequence. The mean never resets, the
    first row of a series lags to the last row of the previous one, and only the first two
    sessions of a run count. Kept for comparability with results that were computed this way.
    """

    ENTITY = "entity"
    LITERAL = "literal"


@dataclass(frozen=True)
class Rule:
    """Flags sessions where a metric's running mean is in one tail of its series' distribution.

    Attributes:
        metric: the per-session metric column.
        percentile: the threshold percentile, from 0 to 100.
        direction: ``"low"`` flags means at or below the percentile, ``"high"`` at or above it.
        kind: the label for this type of run in generated column names.
    """

    metric: str
    percentile: float
    direction: str
    kind: str = "slump"

    def __post_init__(self) -> None:
        if self.direction not in ("low", "high"):
            raise ValueError(
                f"direction must be 'low' or 'high', not {self.direction!r}"
            )
        if not isinstance(self.percentile, Real) or not 0 <= self.percentile <= 100:
            raise ValueError(
                f"percentile must be from 0 to 100, not {self.percentile!r}"
            )

    @property
    def name(self) -> str:
        return f"{self.metric}_{self.kind}"

    @property
    def mean(self) -> str:
        return mean_column(self.metric)

    @property
    def threshold(self) -> str:
        return f"{self.mean}_{self.percentile:g}pctl".replace(".", "_")

    @property
    def flag(self) -> str:
        return f"in_{self.name}"

    @property
    def start(self) -> str:
        return f"{self.name}_start"

    @property
    def run_id(self) -> str:
        return f"{self.name}_id"

    @property
    def features(self) -> list[str]:
        """Feature column names: run count, total sessions in runs, and mean run length."""
        return [f"{self.name}_count", f"{self.name}_days", f"{self.name}_avg_len"]


@dataclass(frozen=True)
class Study:
    """Specifies a forecast of next period's ``target`` total from current totals and slumps."""

    panel: Panel
    rules: tuple[Rule, ...]
    target: str

    def __post_init__(self) -> None:
        if self.target not in self.metrics:
            raise ValueError(
                f"target must be one of {self.metrics}, not {self.target!r}"
            )

    @property
    def metrics(self) -> list[str]:
        return get_rule_metrics(self.rules)

    @property
    def slump_features(self) -> list[str]:
        return [feature for rule in self.rules for feature in rule.features]

    @property
    def features(self) -> list[str]:
        return self.metrics + self.slump_features

    @property
    def label(self) -> str:
        return label_column(self.target)


def get_rule_metrics(rules: Sequence[Rule]) -> list[str]:
    """Return the distinct metrics used by ``rules``, preserving order."""
    return list(dict.fromkeys(rule.metric for rule in rules))


def mean_column(metric: str) -> str:
    """Return the column name for a metric's season-to-date mean."""
    return f"{metric}_stdt"


def label_column(metric: str) -> str:
    """Return the column name for a metric's total in the next period."""
    return f"next_year_{metric}"
