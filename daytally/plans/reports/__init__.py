"""Runs of the predefined SQL reports."""
