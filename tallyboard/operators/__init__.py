"""General DataFrame operators that the domain models are built from."""

from tallyboard.operators.ordering import asc, desc
from tallyboard.operators.rows import first_event_flag, latest_per_key, previous_row

__all__ = ["asc", "desc", "first_event_flag", "latest_per_key", "previous_row"]
