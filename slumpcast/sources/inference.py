"""Type inference for string columns, based on a full scan of their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import column

# Ordered from narrowest to widest.
TYPES = ["empty", "bigint", "double", "string"]
WHOLE_NUMBER = r"\A-?[0-9]{1,18}\z"
DECIMAL_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def _narrowest_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), TYPES.index("empty"))
        .when(text.rlike(WHOLE_NUMBER), TYPES.index("bigint"))
        .when(text.rlike(DECIMAL_NUMBER), TYPES.index("double"))
        .otherwise(TYPES.index("string"))
    )


def infer_types(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer each string field's narrowest type per group, with null and non-null counts."""

    def profile_field(name: str) -> Column:
        widest_type_index = F.coalesce(F.max(_narrowest_type(column(name))), F.lit(0))
        return F.struct(
            F.lit(name).alias("field_name"),
            F.lit(TYPES)[widest_type_index].alias("inferred_type"),
            (F.count("*") - F.count(column(name))).alias("null_values"),
            F.count(column(name)).alias("filled_values"),
        )

    profiles = F.array(*map(profile_field, fields)).alias("_profiles")
    return df.groupBy(*by).agg(profiles).select(*by, F.inline("_profiles"))
