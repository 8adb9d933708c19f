"""Slump detection, distributions and next-period forecasts for panel data on Spark."""

from slumpcast.spec import Mode, Panel, Rule, Study

__all__ = ["Mode", "Panel", "Rule", "Study"]
