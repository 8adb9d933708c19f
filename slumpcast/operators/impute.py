"""Mean imputation using incomplete rows as donors.

Series with missing features are rarely representative: most are very short. Fill values are
therefore means over the incomplete rows (the *donors*) instead of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import any_missing
from slumpcast.operators.skew import skew_join


def filter_incomplete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the donor rows, in which at least one feature is null."""
    return df.filter(any_missing(features))


def _aggregate_per_column(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    build_aggregates: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Aggregate all ``columns`` the same way in one pass, returning a row per group and column."""

    def build_stats_struct(name: str) -> Column:
        aggregates = [
            expr.alias(alias) for alias, expr in build_aggregates(F.col(name)).items()
        ]
        return F.struct(F.lit(name).alias("column_name"), *aggregates)

    column_stats = F.array(*map(build_stats_struct, columns)).alias("_entries")
    return df.groupBy(*by).agg(column_stats).select(*by, F.inline("_entries"))


def compute_donor_means(
    df: DataFrame,
    columns: Sequence[str],
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the donor count, non-null donor count and donor mean per group and column."""
    is_donor = any_missing(features)

    def build_aggregates(value: Column) -> dict[str, Column]:
        donor_value = F.when(is_donor, value)
        return {
            "donors": F.count_if(is_donor),
            "donor_values": F.count(donor_value),
            "fill_value": F.avg(donor_value),
        }

    return _aggregate_per_column(df, by, columns, build_aggregates)


def impute_from_incomplete(
    df: DataFrame,
    columns: Sequence[str],
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace nulls in ``columns``, which become doubles, with the mean of the group's donors.

    Nulls remain where no donor has a value. ``df`` is read twice and should be materialized.
    """
    with_group_key = df.withColumn("_group", F.struct(*by))
    donor_means = (
        filter_incomplete_rows(with_group_key, features)
        .groupBy("_group")
        .agg(F.struct(*(F.avg(name).alias(name) for name in columns)).alias("_fill"))
    )
    imputed_cols = {
        name: F.coalesce(F.col(name), F.col("_fill")[name]) for name in columns
    }
    return (
        skew_join(with_group_key, donor_means, ["_group"])
        .withColumns(imputed_cols)
        .select(*df.columns)
    )


def null_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and null count per group and column."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {"total_rows": F.count("*"), "nulls": F.count_if(value.isNull())}

    return _aggregate_per_column(df, by, columns, build_aggregates)


def build_imputation_report(
    before: DataFrame, after: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the null counts before and after imputation per group and column."""
    nulls_before = null_counts(before, columns, by).withColumnRenamed(
        "nulls", "nulls_before"
    )
    nulls_after = null_counts(after, columns, by).withColumnRenamed(
        "nulls", "nulls_after"
    )
    return nulls_before.join(nulls_after.drop("total_rows"), [*by, "column_name"])
