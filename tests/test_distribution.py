import pytest

from slumpcast.panels.batting import hit_distribution
from tests.support import create_df, collect_sorted


@pytest.fixture
def plays(spark):
    hits = {
        (2010, "a"): 40,
        (2010, "b"): 80,
        (2010, "c"): 39,
        (2010, "d"): 60,
        (2010, "e"): 100,
    }
    hits |= {(2011, "a"): 0, (2011, "b"): 0, (2011, "c"): 8}
    rows = [
        (*key, int(play < count)) for key, count in hits.items() for play in range(200)
    ]
    return create_df(spark, "mlb_season int, batter string, hit_flag int", rows)


def test_report_includes_only_qualifying_batters(plays, at_any_size):
    assert collect_sorted(hit_distribution(plays, "player")) == [
        (2010, "a", 40, 0.2, 200, 40, 40 / 280, 55, 85, 30 / 70),
        (2010, "b", 80, 0.4, 200, 120, 120 / 280, 55, 85, 30 / 70),
        (2010, "d", 60, 0.3, 200, 180, 180 / 280, 55, 85, 30 / 70),
        (2010, "e", 100, 0.5, 200, 280, 1.0, 55, 85, 30 / 70),
    ]


def test_dispersion_is_null_when_median_is_zero(plays):
    report_df = hit_distribution(plays, "player", min_hits=0).filter(
        "mlb_season = 2011"
    )
    assert collect_sorted(report_df, "cum_pct", "p75", "cv") == [
        (0, 4, None),
        (0, 4, None),
        (1, 4, None),
    ]


def test_unknown_level_is_rejected(plays):
    with pytest.raises(ValueError, match="level must be"):
        hit_distribution(plays, "team")
