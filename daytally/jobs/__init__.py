"""Batch jobs that read from a data root or the catalog and maintain the warehouse tables."""
