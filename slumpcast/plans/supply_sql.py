"""DuckDB reference SQL for the analyses of shipped order lines."""

from slumpcast.plans.inputs_sql import (
    distribution_sql,
    labelled,
    run_ids_sql,
    split,
    run_summary_sql,
)

_RULES = (("accepted", 15, "<="), ("returned", 85, ">="))


def _features_sql(entity_col: str) -> str:
    daily_shipments = f"""
        SELECT year(l_shipdate)::INT AS ship_year, {entity_col}, l_shipdate::DATE AS ship_date,
               count(*) FILTER (l_returnflag = 'A') AS accepted,
               count(*) FILTER (l_returnflag = 'R') AS returned
        FROM lineitem WHERE {entity_col} IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL
    """
    series_keys = f"ship_year, {entity_col}"
    return run_summary_sql(
        run_ids_sql(daily_shipments, _RULES, series_keys, "ship_date"),
        _RULES,
        series_keys,
    )


_QUALIFYING_SUPPLIERS = """
    SELECT year(l_shipdate)::INT AS ship_year, l_suppkey,
           count(*) FILTER (l_returnflag = 'A') AS accepted,
           accepted / count(*) AS accepted_rate, count(*) AS shipped
    FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
    GROUP BY ship_year, l_suppkey HAVING accepted >= 25
"""

SUPPLIER_FEATURES = _features_sql("l_suppkey")

SUPPLIER_DISTRIBUTION = distribution_sql(
    _QUALIFYING_SUPPLIERS, "ship_year", "l_suppkey", "accepted"
)

PART_TRAINING_TABLE = split(
    labelled(_features_sql("l_partkey"), "ship_year", "l_partkey", "accepted"),
    "ship_year",
)
