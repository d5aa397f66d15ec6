"""Datasets and KPIs for the revenue cycle dashboard."""
