"""Runs that write, load and validate exports and snapshots."""
