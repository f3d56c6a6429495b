"""SQL fragments shared by the ``check_sql`` modules.

Each package has a reference implementation of its jobs in DuckDB SQL, over views named after the source tables.
The reference SQL favours simplicity over scalability, and the tests compare job output against it.
"""

# posting: payments for returned rentals with a matching film and store. sale: those with a non-null amount.
SALES_CTE = """
posting AS (
    SELECT r.rental_id, f.film_id, st.store_id, r.rental_id AS time_id, p.amount, p.payment_date,
           r.last_update, r.return_date::DATE AS return_day,
           year(r.return_date)::INT AS year, month(r.return_date)::INT AS month
    FROM payment p
    JOIN rental r ON r.rental_id = p.rental_id AND r.return_date IS NOT NULL
    JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN film f ON f.film_id = i.film_id
    JOIN staff s ON s.staff_id = r.staff_id
    JOIN store st ON st.store_id = s.store_id),
sale AS (SELECT * FROM posting WHERE amount IS NOT NULL)"""

RATED_RENTALS_CTE = """
rated AS (
    SELECT r.*, f.film_id, f.title, f.rental_rate
    FROM rental r
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN film f ON f.film_id = i.film_id)"""

STORE_RENTALS_CTE = """
lent AS (SELECT r.*, store_id FROM rental r JOIN staff USING (staff_id) JOIN store USING (store_id))"""

CATEGORIES_CTE = """
entry AS (
    SELECT film_id, title, len(categories) AS entries, unnest(categories, recursive := true) FROM film),
main_entry AS (
    SELECT * FROM entry QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY category_id) = 1)"""


def calls(request_type: str) -> str:
    return (
        f"(SELECT DISTINCT * FROM desk_request WHERE request_type = '{request_type}')"
    )


def fits_length_sql(text_expr: str, max_length: int) -> str:
    return f"coalesce(length(rtrim({text_expr}, ' ')) <= {max_length}, false)"


def days_late_sql(rented_at: str, returned_at: str) -> str:
    return f"greatest((epoch_us({returned_at}) - epoch_us({rented_at} + INTERVAL 3 DAY)) // 86400000000, 0)::INT"


def total(amount_expr: str) -> str:
    return f"coalesce(sum({amount_expr}), 0)::DECIMAL(18,2)"
