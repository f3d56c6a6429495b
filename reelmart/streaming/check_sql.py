"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from reelmart.plans.check_sql import SALES_CTE, total

FACT_PER_PAYMENT = f"""
WITH {SALES_CTE}
SELECT rental_id, film_id, store_id, time_id, amount FROM sale
"""

DAILY_SALES = f"""
WITH {SALES_CTE}
SELECT return_day, month, count(*) AS payments, {total("amount")} AS total FROM sale GROUP BY ALL
"""

HOURLY_REQUESTS = """
SELECT date_trunc('hour', called_at) AS hour_start, coalesce(request_type, 'unknown') AS request_type,
       count(DISTINCT request_id) AS requests, min(called_at) AS first_called_at, max(called_at) AS last_called_at
FROM desk_request GROUP BY 1, 2
"""

UNPAID_RENTALS = """
SELECT rental_id, customer_id, rental_date
FROM rental r
WHERE rental_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM payment p
    WHERE p.rental_id = r.rental_id AND amount > 0
      AND payment_date BETWEEN rental_date AND rental_date + INTERVAL 24 HOUR)
"""

CUSTOMER_VISITS = """
WITH stepped AS (
    SELECT *, rental_date > lag(rental_date) OVER own + INTERVAL 30 MINUTE AS opens
    FROM rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
    WINDOW own AS (PARTITION BY customer_id ORDER BY rental_date)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY rental_date) AS visit FROM stepped)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end, count(*) AS rentals
FROM numbered GROUP BY customer_id, visit
"""
