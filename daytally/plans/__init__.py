"""Predefined runs: each takes ``(spark, data_root)`` and returns a DataFrame.

They combine sources, operators and jobs over one folder that holds the marketplace's
tables as ``<name>.parquet``. All writes go to a new warehouse in the cluster's scratch
folder, so they can be tried on any data without touching production tables. Dates default to the
marketplace's first big sale, in March 2015. The command line exposes only the read-only
analyses, and requires explicit dates.

Where a run's result can be expressed in plain SQL, its package has a ``.sql`` file of the same
name; see :mod:`daytally.plans.definitions`.
"""

from datetime import date, datetime

CLOSED_DAY = date(2015, 2, 19)
SALE_DAY = date(2015, 3, 10)
DAY_AFTER_SALE = date(2015, 3, 11)
SALE_MONTH_START = date(2015, 3, 1)
SALE_MONTH_END = date(2015, 3, 31)
SALE_MONTH_CLOSE = datetime(2015, 4, 1)
