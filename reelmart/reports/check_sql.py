"""DuckDB reference SQL for the exact (non-approximate) reports, using their default arguments."""

from reelmart.plans.check_sql import (
    CATEGORIES_CTE,
    RATED_RENTALS_CTE,
    SALES_CTE,
    STORE_RENTALS_CTE,
    days_late_sql,
    total,
)

_RENTALS_AND_TOTAL = f"count(DISTINCT rental_id) AS rentals, {total('amount')} AS total"

SALES_BY_DAY = f"""
WITH {SALES_CTE}
SELECT {total("amount")} AS total, month, return_day FROM sale GROUP BY ALL ORDER BY month, return_day
"""

SALES_BY_MONTH = f"""
WITH {SALES_CTE}
SELECT year, month, {total("amount")} AS total FROM sale GROUP BY ALL
"""

LAYOUT_REVENUE_GAP = f"""
WITH {SALES_CTE},
marked AS (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY amount) = 1 AS kept FROM sale)
SELECT return_day, {total("amount")} AS snowflake_total, {total("if(kept, amount, 0)")} AS star_total,
       count(*) - count(DISTINCT rental_id) AS dropped_payments, {total("if(kept, 0, amount)")} AS gap
FROM marked GROUP BY ALL
"""

SALES_GEOGRAPHY_ROLLUP = f"""
WITH {SALES_CTE},
placed AS (SELECT * FROM sale JOIN store USING (store_id) LEFT JOIN city USING (city_id))
SELECT 'store' AS grain, country, city, store_id, {_RENTALS_AND_TOTAL} FROM placed GROUP BY ALL
UNION ALL SELECT 'city', country, city, NULL, {_RENTALS_AND_TOTAL} FROM placed GROUP BY ALL
UNION ALL SELECT 'country', country, NULL, NULL, {_RENTALS_AND_TOTAL} FROM placed GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, NULL, {_RENTALS_AND_TOTAL} FROM placed HAVING count(*) > 0
"""

SALES_CUBE_YEAR_CATEGORY = f"""
WITH {SALES_CTE}, {CATEGORIES_CTE}
SELECT year, category_id, category_name, {_RENTALS_AND_TOTAL}
FROM sale JOIN main_entry USING (film_id)
GROUP BY CUBE (year, (category_id, category_name))
HAVING count(*) > 0
"""

STORE_SALES_TREND = f"""
WITH {SALES_CTE},
calendar AS (
    SELECT store_id, unnest(generate_series(min(return_day), max(return_day), INTERVAL 1 DAY))::DATE AS return_day
    FROM sale GROUP BY store_id),
daily AS (
    SELECT store_id, return_day, {total("amount")} AS total
    FROM calendar LEFT JOIN sale USING (store_id, return_day) GROUP BY ALL)
SELECT *, (sum(total) OVER week)::DECIMAL(18,2) AS last_7_days,
       (sum(total) OVER this_year)::DECIMAL(18,2) AS year_to_date
FROM daily
WINDOW week AS (PARTITION BY store_id ORDER BY return_day RANGE INTERVAL 6 DAY PRECEDING),
       this_year AS (PARTITION BY store_id, year(return_day) ORDER BY return_day)
"""

TOP_FILMS_PER_STORE = f"""
WITH {SALES_CTE},
earned AS (SELECT store_id, year, film_id, {_RENTALS_AND_TOTAL} FROM sale GROUP BY ALL)
SELECT store_id, year, (row_number() OVER (PARTITION BY store_id, year ORDER BY total DESC, film_id))::INT AS place,
       film_id, title, rentals, total
FROM earned JOIN film USING (film_id)
QUALIFY place <= 10
"""

TOP_ACTORS_BY_YEAR = f"""
WITH {SALES_CTE},
credit AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS cast_size FROM film_actor JOIN actor USING (actor_id)),
earned AS (
    SELECT year, actor_id, first_name, last_name, {_RENTALS_AND_TOTAL},
           sum(amount::DOUBLE / cast_size) AS shared_total
    FROM sale JOIN credit USING (film_id) GROUP BY ALL)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY rentals DESC, actor_id))::INT AS place,
       * EXCLUDE (year)
FROM earned QUALIFY place <= 10
"""

OVERDUE_RENTALS = f"""
WITH {RATED_RENTALS_CTE}
SELECT rental_id, customer_id, email, title, rental_date + INTERVAL 3 DAY AS due_at,
       {days_late_sql("rental_date", "TIMESTAMP '2024-01-01'")} AS days_late,
       (days_late * rental_rate)::DECIMAL(18,2) AS accrued_fee
FROM rated LEFT JOIN rental_customer USING (customer_id)
WHERE return_date IS NULL AND due_at < TIMESTAMP '2024-01-01'
"""

FILM_AVAILABILITY = """
SELECT film_id, store_id, count(DISTINCT i.inventory_id) AS copies, count(DISTINCT r.inventory_id) AS copies_out,
       copies - copies_out AS copies_in, min(rental_date) + INTERVAL 3 DAY AS next_due_at
FROM inventory i
JOIN film USING (film_id)
JOIN store USING (store_id)
LEFT JOIN rental r ON r.inventory_id = i.inventory_id AND r.return_date IS NULL
GROUP BY film_id, store_id
"""

RENTALS_OUT_BY_DAY = f"""
WITH {STORE_RENTALS_CTE},
calendar AS (
    SELECT store_id,
           unnest((SELECT generate_series(min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY) FROM lent))
           AS midnight
    FROM (SELECT DISTINCT store_id FROM lent WHERE rental_date IS NOT NULL))
SELECT c.store_id, midnight::DATE AS calendar_day, count(rental_id) AS rentals_out,
       count(rental_id) FILTER (rental_date + INTERVAL 3 DAY < midnight) AS rentals_overdue
FROM calendar c
LEFT JOIN lent r ON r.store_id = c.store_id AND rental_date <= midnight
                AND coalesce(return_date, TIMESTAMP 'infinity') > midnight
GROUP BY ALL
"""

CUSTOMER_ACCOUNTS = f"""
WITH {RATED_RENTALS_CTE},
priced AS (SELECT *, {days_late_sql("rental_date", "return_date")} AS days_late FROM rated)
SELECT c.customer_id, count(rental_id) AS rentals, count(rental_id) - count(return_date) AS open_rentals,
       count(*) FILTER (days_late > 0) AS late_rentals, {total("days_late * rental_rate")} AS late_fees,
       (SELECT {total("amount")} FROM payment p WHERE p.customer_id = c.customer_id) AS paid
FROM rental_customer c LEFT JOIN priced r ON r.customer_id = c.customer_id
GROUP BY c.customer_id
"""

CUSTOMER_COHORTS = """
WITH dated AS (
    SELECT customer_id, rental_date,
           date_trunc('month', min(rental_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL),
cohort AS (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, rental_date::DATE)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, count(*) AS rentals,
       count(DISTINCT customer_id) / min(members) AS retention
FROM dated JOIN cohort USING (cohort_month)
GROUP BY ALL
"""

FILMS_RENTED_TOGETHER = """
WITH member AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, staff_id, rental_date::DATE) AS basket, film_id
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE customer_id IS NOT NULL AND staff_id IS NOT NULL AND rental_date IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS own FROM member)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS baskets,
       count(*) * (SELECT max(basket) FROM member) / (a.own * b.own) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.own, b.own
HAVING count(*) >= 2
"""
