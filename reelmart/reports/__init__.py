"""Read-only reports on sales, stock and customers."""

from reelmart.reports.customers import (
    customer_accounts,
    customer_cohorts,
    films_rented_together,
)
from reelmart.reports.estimates import (
    approx_distinct_renters,
    approx_frequent_searches,
    approx_rental_hours,
)
from reelmart.reports.rankings import top_actors_by_year, top_films_per_store
from reelmart.reports.sales import (
    layout_revenue_gap,
    sales_by_day,
    sales_by_month,
    sales_cube_year_category,
    sales_geography_rollup,
    store_sales_trend,
)
from reelmart.reports.stock import (
    film_availability,
    overdue_rentals,
    rentals_out_by_day,
)

__all__ = [
    "sales_by_day",
    "sales_by_month",
    "layout_revenue_gap",
    "sales_geography_rollup",
    "sales_cube_year_category",
    "store_sales_trend",
    "top_films_per_store",
    "top_actors_by_year",
    "overdue_rentals",
    "film_availability",
    "rentals_out_by_day",
    "customer_accounts",
    "customer_cohorts",
    "films_rented_together",
    "approx_distinct_renters",
    "approx_rental_hours",
    "approx_frequent_searches",
]
