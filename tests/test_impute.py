import pytest

from slumpcast.operators import impute
from tests.support import create_df, collect_sorted

FEATURES = ["f1", "f2"]
COLUMNS = [*FEATURES, "y"]


@pytest.fixture
def table(spark):
    rows = [
        (1, 1, 10, 100),
        (2, None, 20, 200),
        (3, 3, None, None),
        (4, 8, 40, None),
        (5, None, 60, 400),
    ]
    return create_df(spark, "id int, f1 int, f2 int, y double", rows)


def test_row_missing_only_label_is_not_a_donor(table):
    assert collect_sorted(impute.filter_incomplete_rows(table, FEATURES), "id") == [
        (2,),
        (3,),
        (5,),
    ]


def test_fill_values_are_means_over_donors_only(table):
    means = impute.compute_donor_means(table, COLUMNS, FEATURES)
    assert collect_sorted(means) == [
        ("f1", 3, 1, 3.0),
        ("f2", 3, 2, 40.0),
        ("y", 3, 2, 300.0),
    ]


def test_imputes_all_rows_with_donor_means(table, at_any_size):
    imputed = impute.impute_from_incomplete(table, COLUMNS, FEATURES)
    assert collect_sorted(imputed) == [
        (1, 1, 10, 100),
        (2, 3, 20, 200),
        (3, 3, 40, 300),
        (4, 8, 40, 300),
        (5, 3, 60, 400),
    ]
    report = impute.build_imputation_report(table, imputed, COLUMNS)
    assert collect_sorted(report) == [("f1", 5, 2, 0), ("f2", 5, 1, 0), ("y", 5, 2, 0)]


def test_group_without_donors_keeps_nulls(table):
    grouped = table.withColumn("complete", table.id.isin(1, 4))
    imputed = impute.impute_from_incomplete(grouped, COLUMNS, FEATURES, by=["complete"])
    assert collect_sorted(imputed, "id", "y") == [
        (1, 100),
        (2, 200),
        (3, 300),
        (4, None),
        (5, 400),
    ]
