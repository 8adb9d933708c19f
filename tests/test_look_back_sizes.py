"""Look-backs over long sequences scale by adding tasks rather than increasing task size."""

import pytest
from pyspark.sql import functions as F

from slumpcast import tasks
from slumpcast.operators import groups, runs
from slumpcast.plans import form, form_sql
from tests.support import assert_matches_sql, collect_sorted


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            form.slump_detail_literal, form_sql.LITERAL_SLUMP_DETAIL, id="detail"
        ),
        pytest.param(form.slump_detail_preview, form_sql.DETAIL_PREVIEW, id="preview"),
    ],
)
def test_global_run_id_partitions_scale_with_row_count(
    spark, odd_data, monkeypatch, query, sql
):
    captured = []
    original_run_ids = runs.literal_run_ids
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(groups, "LOOK_BACK_BLOCK_ROWS", 3)
    monkeypatch.setattr(
        runs,
        "literal_run_ids",
        lambda *args: captured.append(original_run_ids(*args)) or captured[0],
    )
    assert_matches_sql(query(spark, odd_data), odd_data, sql)
    assert captured[0].rdd.getNumPartitions() >= captured[0].count() / 20 > 1


def test_skewed_group_partitions_scale_with_row_count(spark, as_if_huge, monkeypatch):
    def add_lag(df, strategy):
        return strategy.look_back(
            df, "id", 1, lambda window: {"previous": F.lag("id").over(window)}
        )

    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    result = groups.apply_with_skew_handling(
        spark.range(300).selectExpr("id", "id % 1 AS g"), ["g"], add_lag
    )
    assert collect_sorted(result, "id", "previous") == [
        (0, None),
        *((n + 1, n) for n in range(299)),
    ]
    assert sum(1 for partition in result.rdd.glom().collect() if partition) > 20
