"""Spark jobs that turn raw crowdfunding exports into clean tables, reports and forecasts."""

__version__ = "0.1.0"
