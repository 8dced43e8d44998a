"""Compute monthly sales rep payouts from payments and orders with Spark."""

from earnmark.settings import Kit, LookupPolicy, Month, Settings, TableSource

__all__ = ["Kit", "LookupPolicy", "Month", "Settings", "TableSource"]
