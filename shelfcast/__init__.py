"""Spark jobs for demand forecasting by shop and item."""

from shelfcast.layout import HORIZON, Layout

__all__ = ["HORIZON", "Layout"]
