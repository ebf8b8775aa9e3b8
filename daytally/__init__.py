"""Daily business summaries and ad-hoc SQL jobs for an online marketplace, on PySpark."""

__version__ = "0.1.0"
