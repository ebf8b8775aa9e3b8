"""Marketplace status and channel codes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Order statuses that generate no revenue.
AWAITING_PAYMENT = 0
CANCELLED = -6
TIMED_OUT = -7
UNPAID_STATUSES = (AWAITING_PAYMENT, CANCELLED, TIMED_OUT)

# Stages of the return process for a paid order or item.
RETURN_STATUSES = (-1, -2, -3, -4, -5)

# Status of an active user account.
ACTIVE = 1

# Invitation statuses: the invitee has signed up, or has also started using the account.
REGISTERED = 1
ACTIVATED = 2

# Maps each reporting channel to its sign-up codes.
CHANNEL_CODES = {0: (1, 2), 1: (3, 4)}


def is_paid(status_col: str = "status") -> Column:
    """Return whether an order or item was paid. A null status yields null, which filters drop."""
    return ~col(status_col).isin(*UNPAID_STATUSES)


def is_accepted(status_col: str = "status") -> Column:
    """Return whether an invitation resulted in a sign-up."""
    return col(status_col).isin(REGISTERED, ACTIVATED)


def channel_from_code(code_col: str = "channel_code") -> Column:
    """Map a sign-up code to its reporting channel, or null if the code is unknown."""
    return coalesce(
        *(
            when(col(code_col).isin(*codes), channel)
            for channel, codes in CHANNEL_CODES.items()
        )
    )
