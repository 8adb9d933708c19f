"""Supplier and part panels built from shipped order lines, with one session per ship date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slumpcast.functions import flag_equals, period_of
from slumpcast.operators.aggregate import aggregate_by_session
from slumpcast.spec import Panel, Rule, Study

SUPPLIERS = Panel(entity="l_suppkey", period="ship_year", date="ship_date")
PARTS = Panel(entity="l_partkey", period="ship_year", date="ship_date")

SHIPPING_SLUMPS = (Rule("accepted", 15, "low"), Rule("returned", 85, "high"))

SUPPLIER_ACCEPTANCE = Study(SUPPLIERS, SHIPPING_SLUMPS, target="accepted")
PART_ACCEPTANCE = Study(PARTS, SHIPPING_SLUMPS, target="accepted")


def prepare_shipments(line_items: DataFrame) -> DataFrame:
    """Add the ship date, ship year, and accepted and returned flags."""
    return line_items.withColumns(
        {
            "ship_date": F.to_date("l_shipdate"),
            "ship_year": period_of("l_shipdate"),
            "accepted_flag": flag_equals("l_returnflag", "A"),
            "returned_flag": flag_equals("l_returnflag", "R"),
        }
    )


def aggregate_daily_shipments(line_items: DataFrame, panel: Panel) -> DataFrame:
    """Count accepted and returned line items per entity and ship date."""
    measures = {
        "accepted_flag": {"accepted": "sum"},
        "returned_flag": {"returned": "sum"},
    }
    return aggregate_by_session(prepare_shipments(line_items), panel, measures)
