"""Spatial hotspots, transaction reports and word counts on Spark."""

from tallygrid.grid import Grid
from tallygrid.operators.transactions.rule import ValueRule

__all__ = ["Grid", "ValueRule"]
