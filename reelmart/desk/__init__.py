"""Batch jobs for the rental desk routines: sign-ups, rentals, returns, fees and searches.

A batch produces the same result as applying its requests sequentially in ``request_id`` order.
"""

from reelmart.desk.fees import late_fee_payments, late_fees, returns_to_sales
from reelmart.desk.migration import (
    onboard_cities_as_written,
    process_returns_as_written,
)
from reelmart.desk.rentals import record_rentals, screen_rental_requests
from reelmart.desk.replay import (
    apply_authorized_requests,
    desk_to_sales,
    merge_rental_changes,
)
from reelmart.desk.returns import process_returns, stamp_returned_copies
from reelmart.desk.search import (
    find_customers_by_name,
    search_films,
    search_films_batch,
    searches_without_results,
)
from reelmart.desk.signups import (
    get_or_create_places,
    lookup_signup_country,
    misplaced_signups,
    onboard_customers,
)
from reelmart.desk.sql_functions import run_sql, sql_routines

__all__ = [
    "onboard_customers",
    "get_or_create_places",
    "lookup_signup_country",
    "misplaced_signups",
    "record_rentals",
    "screen_rental_requests",
    "process_returns",
    "stamp_returned_copies",
    "late_fees",
    "late_fee_payments",
    "returns_to_sales",
    "merge_rental_changes",
    "apply_authorized_requests",
    "desk_to_sales",
    "search_films",
    "search_films_batch",
    "searches_without_results",
    "find_customers_by_name",
    "sql_routines",
    "run_sql",
    "process_returns_as_written",
    "onboard_cities_as_written",
]
