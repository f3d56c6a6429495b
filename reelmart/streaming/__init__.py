"""Streaming jobs that update tables incrementally as source files arrive.

Each job processes all available files, stops, and returns its table; the next run with the same target
directory resumes from the checkpoint. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep it running.
``files_per_batch`` limits the size of a micro-batch. Results are independent of batching, arrival order and
restarts, and late data is never dropped. The jobs therefore use no watermarks, and they persist state
in tables rather than in a state store that would grow without bound.
"""

from reelmart.streaming.activity import (
    stream_customer_visits,
    stream_request_counts,
    stream_returns,
    stream_unpaid_rentals,
)
from reelmart.streaming.sales import (
    stream_dim_time,
    stream_sales_by_day,
    stream_snowflake_fact,
    stream_star_fact,
)

__all__ = [
    "stream_dim_time",
    "stream_snowflake_fact",
    "stream_star_fact",
    "stream_sales_by_day",
    "stream_returns",
    "stream_request_counts",
    "stream_unpaid_rentals",
    "stream_customer_visits",
]
