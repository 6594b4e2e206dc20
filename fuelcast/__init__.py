"""Fuel-price snapshots to next-day forecasts and dashboard queries, on Spark."""
