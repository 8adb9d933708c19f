import pandas as pd
import pytest

from slumpcast.operators.correlation import compute_label_correlations
from tests.support import create_df, collect_sorted


def test_correlations_match_pandas_and_are_null_for_constant_column(spark):
    rows = [
        (x, 0.1, y)
        for x, y in [(1, 3.0), (1, 1.0), (2, 3.0), (90, 4.0), (2, 9.0), (7, None)]
    ]
    df = create_df(spark, "x int, steady double, y double", rows)

    constant_row, x_row = collect_sorted(
        compute_label_correlations(df, ["x", "steady"], "y")
    )

    pdf = pd.DataFrame(rows, columns=df.columns).dropna()
    assert constant_row == ("steady", 5, None, None)
    assert x_row[1:] == pytest.approx(
        (5, pdf.x.corr(pdf.y), pdf.x.rank().corr(pdf.y.rank()))
    )
