"""DuckDB reference SQL for the data quality checks, using their default arguments."""

from reelmart.plans.check_sql import (
    CATEGORIES_CTE,
    RATED_RENTALS_CTE,
    days_late_sql,
    total,
)

BROKEN_KEYS = f"""
WITH {CATEGORIES_CTE},
keyed (check_name, key_value) AS (
    SELECT 'payment', rental_id FROM payment
    UNION ALL SELECT 'film_category', film_id FROM entry
    UNION ALL SELECT 'desk_request', request_id FROM desk_request)
SELECT *, count(*) AS row_count FROM keyed GROUP BY ALL HAVING count(*) > 1 OR count(key_value) = 0
"""

MISSING_PARENTS = """
WITH orphan (child_column, missing_id) AS (
    SELECT 'payment.rental_id', rental_id FROM payment ANTI JOIN rental USING (rental_id)
    UNION ALL SELECT 'rental.inventory_id', inventory_id FROM rental ANTI JOIN inventory USING (inventory_id)
    UNION ALL SELECT 'rental.customer_id', customer_id FROM rental ANTI JOIN rental_customer USING (customer_id)
    UNION ALL SELECT 'rental.staff_id', staff_id FROM rental ANTI JOIN staff USING (staff_id)
    UNION ALL SELECT 'inventory.film_id', film_id FROM inventory ANTI JOIN film USING (film_id)
    UNION ALL SELECT 'film_actor.film_id', film_id FROM film_actor ANTI JOIN film USING (film_id)
    UNION ALL SELECT 'film_actor.actor_id', actor_id FROM film_actor ANTI JOIN actor USING (actor_id)
    UNION ALL SELECT 'staff.store_id', store_id FROM staff ANTI JOIN store USING (store_id)
    UNION ALL SELECT 'store.city_id', city_id FROM store ANTI JOIN city USING (city_id)
    UNION ALL SELECT 'rental_customer.city_id', city_id FROM rental_customer ANTI JOIN city USING (city_id))
SELECT *, count(*) AS row_count FROM orphan WHERE missing_id IS NOT NULL GROUP BY ALL
"""

MISSING_VALUES = """
SELECT 'payment.amount' AS column_name, rental_id AS row_id FROM payment WHERE amount IS NULL
UNION ALL SELECT 'film.title', film_id FROM film WHERE title IS NULL
UNION ALL SELECT 'actor.first_name', actor_id FROM actor WHERE first_name IS NULL
UNION ALL SELECT 'actor.last_name', actor_id FROM actor WHERE last_name IS NULL
UNION ALL SELECT 'city.city', city_id FROM city c WHERE c.city IS NULL
UNION ALL SELECT 'city.country', city_id FROM city WHERE country IS NULL
"""

OVERLONG_TEXTS = f"""
WITH {CATEGORIES_CTE},
cell (column_name, row_id, text, max_chars) AS (
    SELECT 'film.title', film_id, title, 255 FROM film
    UNION ALL SELECT 'actor.first_name', actor_id, first_name, 45 FROM actor
    UNION ALL SELECT 'actor.last_name', actor_id, last_name, 45 FROM actor
    UNION ALL SELECT 'city.city', city_id, c.city, 50 FROM city c
    UNION ALL SELECT 'city.country', city_id, country, 50 FROM city
    UNION ALL SELECT DISTINCT 'category.category_name', category_id, category_name, 25 FROM entry)
SELECT column_name, row_id, length(text)::INT AS char_count, max_chars,
       replace(substr(text, max_chars + 1), ' ', '') <> '' AS refused
FROM cell WHERE length(text) > max_chars
"""

OVERFLOWING_FEES = f"""
WITH {RATED_RENTALS_CTE}
SELECT rental_id, return_date IS NULL AS is_open,
       {days_late_sql("rental_date", "coalesce(return_date, TIMESTAMP '2024-01-01')")} AS days_late,
       (days_late * rental_rate)::DECIMAL(18,2) AS fee
FROM rated WHERE abs(fee) > 999.99
"""

PAYMENT_OUTCOMES = f"""
WITH {RATED_RENTALS_CTE}
SELECT year(payment_date)::INT AS year, month(payment_date)::INT AS month,
       CASE WHEN amount IS NULL THEN 'no_amount'
            WHEN r.rental_id IS NULL THEN 'no_rental'
            WHEN return_date IS NULL THEN 'open_rental'
            WHEN film_id IS NULL THEN 'no_film'
            WHEN st.store_id IS NULL THEN 'no_store'
            ELSE 'reported' END AS outcome,
       count(*) AS payments, {total("amount")} AS total
FROM payment p
LEFT JOIN rated r ON r.rental_id = p.rental_id
LEFT JOIN staff s ON s.staff_id = r.staff_id
LEFT JOIN store st ON st.store_id = s.store_id
GROUP BY ALL
"""

PAYMENT_BURSTS = """
WITH stepped AS (
    SELECT *, payment_date > lag(payment_date) OVER same + INTERVAL 5 MINUTE AS opens
    FROM payment WHERE rental_id IS NOT NULL AND amount > 0
    WINDOW same AS (PARTITION BY rental_id, amount ORDER BY payment_date)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rental_id, amount ORDER BY payment_date) AS burst
    FROM stepped)
SELECT rental_id, amount, min(payment_date) AS first_at, max(payment_date) AS last_at, count(*) AS payments,
       (sum(amount) - amount)::DECIMAL(18,2) AS excess
FROM numbered GROUP BY rental_id, amount, burst HAVING count(*) > 1
"""

BLOCKED_RENTALS = """
SELECT b.rental_id, b.inventory_id, b.rental_date, count(*) AS blockers,
       first(a.rental_id ORDER BY a.rental_date, a.rental_id) AS first_blocker_id
FROM rental a JOIN rental b ON a.inventory_id = b.inventory_id
WHERE (a.rental_date < b.rental_date OR a.rental_date = b.rental_date AND a.rental_id < b.rental_id)
  AND (a.return_date IS NULL OR a.return_date > b.rental_date)
GROUP BY ALL
"""

CUSTOMER_GROUPS = """
WITH RECURSIVE contact AS (
    SELECT customer_id, lower(trim(email, ' ')) AS detail FROM rental_customer WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS detail
    FROM rental_customer WHERE length(detail) >= 7),
reach (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM rental_customer
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN contact a ON a.customer_id = r.other_id JOIN contact b ON b.detail = a.detail)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""
