"""Analyses for finance, collections, denial management and billing compliance."""
