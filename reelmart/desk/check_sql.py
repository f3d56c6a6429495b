"""DuckDB reference queries for the desk jobs with their default arguments."""

from reelmart.access.check_sql import DENIED_REQUESTS
from reelmart.plans.check_sql import RATED_RENTALS_CTE, calls, days_late_sql, total
from reelmart.warehouse.check_sql import SNOWFLAKE_FILM, STORE_DIMENSION


def _places(kind: str) -> str:
    """Build CTEs for the cities or countries that sign-ups insert, and the id each sign-up resolves to."""
    return f"""
added_{kind} AS (
    SELECT {kind}_name AS name, min(request_id) AS added_by,
           (SELECT coalesce(max({kind}_id), 0) FROM city) + row_number() OVER (ORDER BY min(request_id)) AS id
    FROM sign_up s
    WHERE NOT EXISTS (SELECT 1 FROM city c WHERE c.{kind} = s.{kind}_name AND c.{kind}_id IS NOT NULL)
    GROUP BY {kind}_name, if({kind}_name IS NULL, request_id, NULL)),
{kind}_of AS (
    SELECT request_id,
           coalesce((SELECT min(c.{kind}_id) FROM city c WHERE c.{kind} = s.{kind}_name),
                    (SELECT id FROM added_{kind} WHERE name = s.{kind}_name),
                    (SELECT id FROM added_{kind} WHERE added_by = s.request_id)) AS {kind}_id
    FROM sign_up s)"""


_SIGN_UPS = (
    f"sign_up AS {calls('insert_customer')}, {_places('country')}, {_places('city')}"
)

NEW_CUSTOMERS = f"""
WITH {_SIGN_UPS}
SELECT request_id,
       (SELECT coalesce(max(customer_id), 0) FROM rental_customer) + row_number() OVER arrival AS customer_id,
       (SELECT coalesce(max(address_id), 0)
        FROM (SELECT address_id FROM store UNION ALL SELECT address_id FROM rental_customer))
       + row_number() OVER arrival AS address_id,
       city_id, country_id, store_id, first_name, last_name, email, 1 AS active,
       TIMESTAMP '2024-02-01' AS last_update
FROM sign_up JOIN country_of USING (request_id) JOIN city_of USING (request_id)
WINDOW arrival AS (ORDER BY request_id)
"""

ADDED_PLACES = f"""
WITH {_SIGN_UPS}
SELECT 'city' AS place_kind, id AS place_id, name AS place_name, country_id, request_id
FROM added_city JOIN country_of ON request_id = added_by
UNION ALL SELECT 'country', id, name, NULL, added_by FROM added_country
"""

CITIES_AS_WRITTEN = f"""
WITH sign_up AS (
    SELECT * FROM {calls("insert_customer")}
    WHERE (SELECT count(DISTINCT c.country_id) FROM city c WHERE c.country = country_name) < 2),
{_places("country")}, {_places("city")}
SELECT id AS city_id, name AS city,
       if(request_id IN (SELECT added_by FROM added_country), NULL, country_id) AS country_id, request_id
FROM added_city JOIN country_of ON request_id = added_by
"""

SIGN_UP_COUNTRIES = f"""
SELECT request_id,
       CASE count(DISTINCT c.country_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       count(DISTINCT c.country_id) AS matches,
       if(count(DISTINCT c.country_id) = 1, min(c.country_id), NULL) AS country_id
FROM {calls("insert_customer")} LEFT JOIN city c ON c.country = country_name
GROUP BY request_id
"""

MISPLACED_SIGN_UPS = f"""
WITH {_SIGN_UPS},
every_city AS (
    SELECT city_id, country FROM city
    UNION ALL SELECT id, country_name FROM added_city JOIN sign_up ON request_id = added_by)
SELECT request_id, city_name, country_name, city_id, country AS city_country,
       if(country IS NULL, 'no_country', 'other_country') AS status
FROM sign_up JOIN city_of USING (request_id) JOIN every_city USING (city_id)
WHERE country_name IS NOT NULL AND country IS DISTINCT FROM country_name
"""

_TYPED_DATE = r"\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"

RENTAL_ANSWERS = f"""
WITH typed AS (SELECT *, trim(rental_date, ' ') AS text FROM {calls("register_rental")}),
parsed AS (
    SELECT *, if(regexp_full_match(text, '{_TYPED_DATE}') AND text NOT LIKE '0000%',
                 try_cast(text AS TIMESTAMP), NULL) AS moment,
           text IS NULL OR moment IS NOT NULL AS ok
    FROM typed)
SELECT request_id, if(ok, 'ok', 'bad_timestamp') AS status,
       if(ok, (SELECT coalesce(max(rental_id), 0) FROM rental)
              + row_number() OVER (PARTITION BY ok ORDER BY request_id), NULL) AS rental_id,
       moment AS rental_date, inventory_id, customer_id, staff_id
FROM parsed
"""

RENTAL_REQUEST_FLAGS = f"""
WITH asked AS {calls("register_rental")}
SELECT request_id,
       NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = a.inventory_id) AS unknown_copy,
       NOT EXISTS (SELECT 1 FROM rental_customer c WHERE c.customer_id = a.customer_id) AS unknown_customer,
       NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = a.staff_id) AS unknown_staff,
       EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = a.inventory_id AND r.return_date IS NULL) AS copy_out,
       EXISTS (SELECT 1 FROM asked b WHERE b.inventory_id = a.inventory_id AND b.request_id < a.request_id)
       AS asked_before
FROM asked a
"""

_RETURNS = f"""
{RATED_RENTALS_CTE},
attempt AS (
    SELECT c.request_id, c.rental_id, c.called_at, r.rental_id IS NOT NULL AS known, r.return_date,
           r.inventory_id, r.customer_id, r.staff_id, r.film_id,
           {days_late_sql("r.rental_date", "c.called_at")} AS days_late, days_late * r.rental_rate AS fee
    FROM {calls("register_return")} c LEFT JOIN rated r ON r.rental_id = c.rental_id),
closing AS (
    SELECT * FROM attempt WHERE known AND return_date IS NULL AND coalesce(abs(fee), 0) <= 999.99
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY request_id) = 1)"""

RETURN_ANSWERS = f"""
WITH {_RETURNS}
SELECT a.request_id, a.rental_id,
       CASE WHEN NOT a.known THEN 'unknown_rental'
            WHEN a.return_date IS NOT NULL OR c.request_id < a.request_id THEN 'already_returned'
            WHEN abs(a.fee) > 999.99 THEN 'fee_overflow'
            ELSE 'ok' END AS status,
       if(status = 'ok', a.days_late, NULL) AS days_late, if(status = 'ok', a.fee, NULL)::DECIMAL(5,2) AS fee
FROM attempt a LEFT JOIN closing c ON c.rental_id = a.rental_id
"""

CLOSINGS = f"""
WITH {_RETURNS}
SELECT rental_id, request_id, called_at AS return_date, fee::DECIMAL(5,2) AS fee FROM closing
"""

STAMPED_INVENTORY = f"""
WITH {_RETURNS}
SELECT inventory_id, film_id, store_id,
       coalesce((SELECT arg_max(called_at, request_id) FROM closing c WHERE c.inventory_id = i.inventory_id),
                last_update) AS last_update
FROM inventory i
"""

LATE_FEE_PAYMENTS = f"""
WITH {_RETURNS}
SELECT rental_id, customer_id, fee::DECIMAL(5,2) AS amount, called_at AS payment_date FROM closing WHERE fee > 0
"""

REVENUE_OF_RETURNS = f"""
WITH {_RETURNS},
paid AS (SELECT rental_id, sum(amount) AS paid FROM payment GROUP BY ALL)
SELECT store_id, called_at::DATE AS return_day, count(*) AS returns_closed,
       {total("greatest(fee, 0)")} AS fee_total, {total("greatest(fee, 0) + coalesce(paid.paid, 0)")} AS total
FROM closing JOIN staff USING (staff_id) JOIN store USING (store_id) LEFT JOIN paid USING (rental_id)
WHERE film_id IS NOT NULL
GROUP BY ALL
"""

LATE_FEES = f"""
WITH {RATED_RENTALS_CTE}
SELECT rental_id, rental_date + INTERVAL 3 DAY AS due_at,
       ((epoch_us(return_date) - epoch_us(rental_date)) // 86400000000)::INT AS rental_days,
       {days_late_sql("rental_date", "return_date")} AS days_late,
       try_cast(days_late * rental_rate AS DECIMAL(5,2)) AS fee
FROM rated WHERE return_date IS NOT NULL
"""

MERGED_RENTALS = f"""
WITH every_rental AS (
    SELECT rental_id, rental_date, inventory_id, customer_id, staff_id, return_date, NULL::BIGINT AS made_by
    FROM rental
    UNION ALL
    SELECT rental_id, rental_date, inventory_id, customer_id, staff_id, NULL, request_id
    FROM ({RENTAL_ANSWERS}) WHERE status = 'ok'),
closing AS (
    SELECT r.rental_id, arg_min(c.called_at, c.request_id) AS closed_at
    FROM every_rental r
    JOIN {calls("register_return")} c ON c.rental_id = r.rental_id
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN film f ON f.film_id = i.film_id
    WHERE (made_by IS NULL OR made_by < c.request_id)
      AND abs(coalesce({days_late_sql("r.rental_date", "c.called_at")} * rental_rate, 0)) <= 999.99
    GROUP BY ALL)
SELECT rental_id, rental_date, inventory_id, customer_id, staff_id,
       coalesce(return_date, closed_at) AS return_date
FROM every_rental LEFT JOIN closing USING (rental_id)
"""

DAILY_REVENUE_AFTER_CALLS = f"""
WITH permitted AS (SELECT * FROM desk_request ANTI JOIN ({DENIED_REQUESTS}) USING (request_id)),
merged AS (WITH desk_request AS (SELECT * FROM permitted) SELECT * FROM ({MERGED_RENTALS})),
sold AS (
    SELECT m.rental_id, m.return_date::DATE AS return_day, old.rental_id IS NULL AS is_new,
           if(old.return_date IS NULL, {days_late_sql("m.rental_date", "m.return_date")} * f.rental_rate, 0) AS fee
    FROM merged m
    LEFT JOIN rental old ON old.rental_id = m.rental_id
    JOIN inventory i ON i.inventory_id = m.inventory_id
    JOIN film f ON f.film_id = i.film_id AND f.film_id IN (SELECT film_id FROM ({SNOWFLAKE_FILM}))
    JOIN staff s ON s.staff_id = m.staff_id AND s.store_id IN (SELECT store_id FROM ({STORE_DIMENSION}))
    WHERE m.return_date IS NOT NULL),
fact AS (
    SELECT return_day, is_new, amount, 0 AS fee FROM sold JOIN payment USING (rental_id) WHERE amount IS NOT NULL
    UNION ALL SELECT return_day, is_new, fee, fee FROM sold WHERE fee > 0)
SELECT return_day, month(return_day)::INT AS month, count(*) AS payments, {total("amount")} AS total,
       {total("fee")} AS fee_total, {total("if(is_new, amount, 0)")} AS new_rental_total
FROM fact GROUP BY ALL
"""

RETURN_ANSWERS_AS_WRITTEN = f"""
WITH answered AS (
    SELECT c.request_id, c.rental_id, f.rental_rate,
           CASE WHEN r.rental_id IS NULL THEN 'unknown_rental'
                WHEN r.return_date IS NOT NULL
                     OR row_number() OVER (PARTITION BY c.rental_id ORDER BY c.request_id) > 1
                THEN 'already_returned'
                ELSE 'ok' END AS status
    FROM {calls("register_return")} c
    LEFT JOIN rental r ON r.rental_id = c.rental_id
    LEFT JOIN film f ON f.film_id = r.inventory_id)
SELECT request_id, rental_id, status, if(status = 'ok', 0 * rental_rate, NULL)::DECIMAL(5,2) AS fee FROM answered
"""

FILMS_FOUND = "SELECT film_id, title, description, release_year FROM film WHERE contains(lower(title), 'action')"

SEARCH_RESULTS = rf"""
SELECT search_text, film_id, title, requests
FROM (SELECT search_text, count(*) AS requests FROM {calls("search_movie")} GROUP BY ALL)
JOIN film ON lower(title) LIKE '%' || lower(search_text) || '%' ESCAPE '\'
"""

SEARCHES_WITHOUT_RESULTS = f"""
SELECT search_text, count(*) AS requests
FROM {calls("search_movie")} ANTI JOIN ({SEARCH_RESULTS}) USING (search_text)
WHERE search_text IS NOT NULL GROUP BY ALL
"""

CUSTOMERS_FOUND = """
SELECT customer_id, store_id, first_name, last_name, email, address_id, active, last_update
FROM rental_customer WHERE first_name = 'Maruel'
"""

FEES_OF_FILMS_FOUND = f"""
WITH priced AS (
    SELECT film_id, rental_id, fee FROM ({LATE_FEES}) JOIN rental USING (rental_id) JOIN inventory USING (inventory_id))
SELECT film_id, title, count(rental_id) AS returned_rentals, {total("fee")} AS fee_total
FROM ({FILMS_FOUND}) LEFT JOIN priced USING (film_id)
GROUP BY ALL
"""
