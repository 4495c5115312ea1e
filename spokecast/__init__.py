"""Bike-share availability analytics on Spark: ingestion, validation, forecasting and serving."""

from spokecast.settings import DEFAULTS, Settings, TreeSettings

__all__ = ["DEFAULTS", "Settings", "TreeSettings"]
