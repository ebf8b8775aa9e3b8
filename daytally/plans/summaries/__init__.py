"""Runs of the deal, reference and user summaries."""
