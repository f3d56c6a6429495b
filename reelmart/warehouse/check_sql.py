"""DuckDB reference queries for the warehouse jobs, assuming an initially empty warehouse."""

from reelmart.plans.check_sql import CATEGORIES_CTE, SALES_CTE, fits_length_sql, total

CATEGORY_DIMENSION = f"""
WITH {CATEGORIES_CTE}
SELECT DISTINCT category_id, left(category_name, 25) AS category_name
FROM entry WHERE {fits_length_sql("category_name", 25)}
"""

STORE_DIMENSION = f"""
SELECT store_id, left(city, 50) AS city, left(country, 50) AS country
FROM store JOIN city c USING (city_id)
WHERE country_id IS NOT NULL AND {fits_length_sql("city", 50)} AND {fits_length_sql("country", 50)}
"""

TIME_DIMENSION = """
SELECT rental_id AS time_id, return_date::DATE AS return_day, day(return_date)::INT AS day,
       month(return_date)::INT AS month, year(return_date)::INT AS year
FROM rental WHERE return_date IS NOT NULL
"""

SNOWFLAKE_FILM = f"""
WITH {CATEGORIES_CTE}
SELECT film_id, category_id, left(title, 255) AS film_title
FROM entry WHERE entries = 1 AND {fits_length_sql("title", 255)} AND {fits_length_sql("category_name", 25)}
"""

STAR_FILM = f"""
WITH {CATEGORIES_CTE}
SELECT film_id, left(category_name, 150) AS category_name, left(title, 255) AS film_title
FROM main_entry WHERE {fits_length_sql("title", 255)} AND {fits_length_sql("category_name", 150)}
"""

STAR_FILM_AS_WRITTEN = f"""
WITH {CATEGORIES_CTE}
SELECT film_id, left(e.title, 150) AS category_name, left(e.category_name, 255) AS film_title
FROM main_entry e WHERE {fits_length_sql("e.title", 150)} AND {fits_length_sql("e.category_name", 255)}
"""

_NAMES_FIT = (
    f"{fits_length_sql('first_name', 45)} AND {fits_length_sql('last_name', 45)}"
)


def _actor_bridge_sql(film_relation: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY film_id, actor_id) AS bridge_id, actor_id, film_id,
       left(first_name, 45) AS first_name, left(last_name, 45) AS last_name
FROM film_actor JOIN actor USING (actor_id) JOIN {film_relation} USING (film_id)
WHERE {_NAMES_FIT}
"""


SNOWFLAKE_ACTOR = _actor_bridge_sql(f"({SNOWFLAKE_FILM})")
STAR_ACTOR = _actor_bridge_sql("film")

SNOWFLAKE_FACT = f"""
WITH {SALES_CTE}
SELECT rental_id, film_id, store_id, time_id, amount
FROM sale JOIN ({SNOWFLAKE_FILM}) USING (film_id) JOIN ({STORE_DIMENSION}) USING (store_id)
"""


def _fact_per_rental_sql(film_query: str) -> str:
    return f"""
WITH {SALES_CTE}
SELECT rental_id, film_id, store_id, time_id, min(amount) AS amount
FROM sale JOIN ({film_query}) USING (film_id) JOIN ({STORE_DIMENSION}) USING (store_id)
GROUP BY ALL
"""


STAR_FACT = _fact_per_rental_sql(STAR_FILM)

SNOWFLAKE_SUMMARY = f"""
SELECT 'fact_rental' AS table_name, count(*) AS row_count, {total("amount")} AS amount_total
FROM ({SNOWFLAKE_FACT})
UNION ALL SELECT 'dim_category', count(*), NULL FROM ({CATEGORY_DIMENSION})
UNION ALL SELECT 'dim_store', count(*), NULL FROM ({STORE_DIMENSION})
UNION ALL SELECT 'dim_time', count(*), NULL FROM ({TIME_DIMENSION})
UNION ALL SELECT 'dim_film', count(*), NULL FROM ({SNOWFLAKE_FILM})
UNION ALL SELECT 'bridge_actor', count(*), NULL FROM ({SNOWFLAKE_ACTOR})
"""

STAR_SUMMARY = f"""
SELECT 'fact_rental' AS table_name, count(*) AS row_count, {total("amount")} AS amount_total
FROM ({STAR_FACT})
UNION ALL SELECT 'dim_store', count(*), NULL FROM ({STORE_DIMENSION})
UNION ALL SELECT 'dim_time', count(*), NULL FROM ({TIME_DIMENSION})
UNION ALL SELECT 'dim_film', count(*), NULL FROM ({STAR_FILM})
UNION ALL SELECT 'bridge_actor', count(*), NULL FROM ({STAR_ACTOR})
"""

SNOWFLAKE_SUMMARY_AS_WRITTEN = f"""
SELECT table_name, row_count * if(table_name IN ('bridge_actor', 'fact_rental'), 2, 1) AS row_count,
       (amount_total * 2)::DECIMAL(18,2) AS amount_total
FROM ({SNOWFLAKE_SUMMARY})
"""

STAR_SUMMARY_AS_WRITTEN = f"""
SELECT 'fact_rental' AS table_name, count(*) AS row_count, {total("amount")} AS amount_total
FROM ({_fact_per_rental_sql(STAR_FILM_AS_WRITTEN)})
UNION ALL SELECT 'dim_store', count(*), NULL FROM ({STORE_DIMENSION})
UNION ALL SELECT 'dim_time', count(*), NULL FROM ({TIME_DIMENSION})
UNION ALL SELECT 'dim_film', count(*), NULL FROM ({STAR_FILM_AS_WRITTEN})
UNION ALL SELECT 'bridge_actor', 2 * count(*), NULL FROM ({STAR_ACTOR})
"""

STAR_SALES_BY_DAY = f"""
SELECT {total("amount")} AS total, month, return_day
FROM ({STAR_FACT}) JOIN ({TIME_DIMENSION}) USING (time_id)
GROUP BY ALL ORDER BY month, return_day
"""


def _text_violations_sql(**limits: int) -> str:
    null_checks = (
        f"if({column} IS NULL, '{column} is null', NULL)" for column in limits
    )
    length_checks = (
        f"if(length(rtrim({column}, ' ')) > {limit}, '{column} is longer than {limit}', NULL)"
        for column, limit in limits.items()
    )
    return ", ".join((*null_checks, *length_checks))


def _missing_parent_sql(parent_name: str, key: str, parent_query: str) -> str:
    return f"if({key} IN (SELECT {key} FROM ({parent_query})), NULL, '{key} is not in {parent_name}')"


_FILM_NOT_LOADED = _missing_parent_sql("dim_film", "film_id", SNOWFLAKE_FILM)

SNOWFLAKE_REFUSALS = f"""
WITH {SALES_CTE}, {CATEGORIES_CTE},
checked (table_name, reason, amount) AS (
    SELECT 'fact_rental',
           concat_ws('; ', if(amount IS NULL, 'amount is null', NULL),
                     {_missing_parent_sql("dim_store", "store_id", STORE_DIMENSION)}, {_FILM_NOT_LOADED}),
           coalesce(amount, 0)
    FROM posting
    UNION ALL
    SELECT 'dim_category', concat_ws('; ', {_text_violations_sql(category_name=25)}), NULL
    FROM (SELECT DISTINCT category_id, category_name FROM entry)
    UNION ALL
    SELECT 'dim_store', concat_ws('; ', {_text_violations_sql(city=50, country=50)}), NULL
    FROM store JOIN city c USING (city_id) WHERE country_id IS NOT NULL
    UNION ALL
    SELECT 'dim_film',
           concat_ws('; ', {_text_violations_sql(film_title=255)}, if(entries > 1, 'film_id is repeated', NULL),
                     {_missing_parent_sql("dim_category", "category_id", CATEGORY_DIMENSION)}),
           NULL
    FROM (SELECT title AS film_title, entries, category_id FROM entry)
    UNION ALL
    SELECT 'bridge_actor', concat_ws('; ', {_text_violations_sql(first_name=45, last_name=45)}, {_FILM_NOT_LOADED}), NULL
    FROM film_actor JOIN actor USING (actor_id) JOIN film USING (film_id))
SELECT table_name, reason, count(*) AS row_count, sum(amount)::DECIMAL(18,2) AS amount_total
FROM checked WHERE reason <> '' GROUP BY ALL
"""

STRICT_STAR_OUTCOMES = f"""
WITH {SALES_CTE}, {CATEGORIES_CTE},
stores AS (
    SELECT store_id, {fits_length_sql("city", 50)} AND {fits_length_sql("country", 50)} AS good
    FROM store JOIN city c USING (city_id) WHERE country_id IS NOT NULL),
films AS (SELECT film_id, {fits_length_sql("title", 255)} AND {fits_length_sql("category_name", 150)} AS good FROM main_entry),
facts AS (
    SELECT count(amount) = count(*)
           AND film_id IN (SELECT film_id FROM films WHERE (SELECT bool_and(good) FROM films))
           AND store_id IN (SELECT store_id FROM stores WHERE (SELECT bool_and(good) FROM stores)) AS good
    FROM posting GROUP BY rental_id, film_id, store_id),
credits AS (SELECT {_NAMES_FIT} AS good FROM film_actor JOIN actor USING (actor_id) JOIN film USING (film_id)),
counted (table_name, candidate_rows, bad_rows) AS (
    SELECT 'dim_store', count(*), count(*) FILTER (NOT good) FROM stores
    UNION ALL SELECT 'dim_time', count(return_date), 0 FROM rental
    UNION ALL SELECT 'dim_film', count(*), count(*) FILTER (NOT good) FROM films
    UNION ALL SELECT 'fact_rental', count(*), count(*) FILTER (NOT good) FROM facts
    UNION ALL SELECT 'bridge_actor', count(*), count(*) FILTER (NOT good) FROM credits)
SELECT *, if(bad_rows = 0, candidate_rows, 0) AS written_rows FROM counted
"""

STRICT_SNOWFLAKE_OUTCOMES = f"""
WITH {SALES_CTE}, {CATEGORIES_CTE},
categories AS (SELECT DISTINCT category_id, {fits_length_sql("category_name", 25)} AS good FROM entry),
stores AS (
    SELECT store_id, {fits_length_sql("city", 50)} AND {fits_length_sql("country", 50)} AS good
    FROM store JOIN city c USING (city_id) WHERE country_id IS NOT NULL),
films AS (
    SELECT film_id, entries = 1 AND {fits_length_sql("title", 255)} AND (SELECT bool_and(good) FROM categories) AS good
    FROM entry),
written_film AS (SELECT film_id FROM films WHERE (SELECT bool_and(good) FROM films)),
credits AS (
    SELECT {_NAMES_FIT} AND film_id IN (FROM written_film) AS good
    FROM film_actor JOIN actor USING (actor_id) JOIN film USING (film_id)),
facts AS (
    SELECT amount IS NOT NULL AND film_id IN (FROM written_film)
           AND store_id IN (SELECT store_id FROM stores WHERE (SELECT bool_and(good) FROM stores)) AS good
    FROM posting),
counted (table_name, candidate_rows, bad_rows) AS (
    SELECT 'dim_category', count(*), count(*) FILTER (NOT good) FROM categories
    UNION ALL SELECT 'dim_store', count(*), count(*) FILTER (NOT good) FROM stores
    UNION ALL SELECT 'dim_time', count(return_date), 0 FROM rental
    UNION ALL SELECT 'dim_film', count(*), count(*) FILTER (NOT good) FROM films
    UNION ALL SELECT 'bridge_actor', count(*), count(*) FILTER (NOT good) FROM credits
    UNION ALL SELECT 'fact_rental', count(*), count(*) FILTER (NOT good) FROM facts)
SELECT *, if(bad_rows = 0, candidate_rows, 0) AS written_rows FROM counted
"""

REFRESHED_SNOWFLAKE_FACT = f"""
WITH {SALES_CTE}
SELECT rental_id, film_id, store_id, time_id, amount,
       CASE WHEN greatest(last_update, payment_date) < TIMESTAMP '2023-01-01' THEN 1
            WHEN greatest(last_update, payment_date) < TIMESTAMP '2023-07-01' THEN 2
            ELSE 3 END AS load_run
FROM sale
"""

REFRESHED_STAR_FACT = f"""
SELECT * FROM ({REFRESHED_SNOWFLAKE_FACT})
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY load_run, amount) = 1
"""

EXTENDED_ACTOR_BRIDGE = """
WITH credit AS (
    SELECT actor_id, film_id, if(last_update < TIMESTAMP '2023-01-01', 1, 2) AS load_run
    FROM film_actor JOIN actor USING (actor_id) JOIN film USING (film_id))
SELECT row_number() OVER (ORDER BY load_run, film_id, actor_id) AS bridge_id, * FROM credit
"""

MONTHLY_CONTROL_TOTALS = f"""
WITH {SALES_CTE}
SELECT t.year, t.month, count(DISTINCT t.time_id) AS time_rows, count(s.time_id) AS fact_rows,
       {total("amount")} AS amount_total
FROM ({TIME_DIMENSION}) t LEFT JOIN sale s ON s.time_id = t.time_id
GROUP BY ALL
"""

REBUILD_STAGES = f"""
WITH {SALES_CTE},
listed AS (
    SELECT stage, unnest(['dim_category', 'dim_store', 'dim_time', 'dim_film', 'bridge_actor', 'fact_rental'])
           AS table_name
    FROM (VALUES ('created'), ('loaded'), ('dropped'), ('rebuilt')) stages (stage))
SELECT stage, table_name,
       stage <> 'dropped' AND NOT (stage = 'rebuilt' AND table_name = 'dim_category') AS present,
       CASE WHEN NOT present THEN NULL
            WHEN stage = 'created' OR table_name NOT IN ('dim_time', 'fact_rental') THEN 0
            WHEN table_name = 'dim_time' THEN (SELECT count(return_date) FROM rental)
            WHEN stage = 'loaded' THEN (SELECT count(*) FROM sale)
            ELSE (SELECT count(DISTINCT rental_id) FROM sale) END AS row_count
FROM listed
"""

SALES_EXTRACT = f"""
WITH {SALES_CTE}, {CATEGORIES_CTE}
SELECT rental_id, return_day, year, month, store_id, c.city, c.country, film_id, f.title AS film_title,
       category_name, amount
FROM sale
JOIN film f USING (film_id)
JOIN store USING (store_id)
LEFT JOIN main_entry USING (film_id)
LEFT JOIN city c USING (city_id)
"""


def _sales_report_sql(layout: str, fact_query: str) -> str:
    return f"""
SELECT '{layout}' AS layout, if(return_day IS NULL, 'month', 'day') AS grain, year, month, return_day,
       count(*) AS fact_rows, {total("amount")} AS total
FROM ({fact_query}) JOIN ({TIME_DIMENSION}) USING (time_id)
GROUP BY GROUPING SETS ((year, month, return_day), (year, month))
"""


SNOWFLAKE_SALES_REPORT = _sales_report_sql("snowflake", SNOWFLAKE_FACT)
STAR_SALES_REPORT = _sales_report_sql("star", STAR_FACT)


def _versions(table: str) -> str:
    """Return SQL that unions a table's base rows with its revisions. Base rows are timestamped ``-infinity``."""
    return f"""(
    SELECT *, '-infinity'::TIMESTAMP AS changed_at, false AS deleted FROM {table}
    UNION ALL BY NAME FROM {table}_revision)"""


def _latest_version_cte(table: str) -> str:
    return f"""
latest_{table} AS (
    SELECT * FROM {_versions(table)}
    QUALIFY row_number() OVER (PARTITION BY {table}_id ORDER BY changed_at DESC, revision_id DESC) = 1
            AND NOT deleted)"""


_LATEST_VERSION_CTES = f"{_latest_version_cte('film')}, {_latest_version_cte('store')}, {_latest_version_cte('city')}"


def _apply_revisions_sql(query: str) -> str:
    override_ctes = "film AS (FROM latest_film), store AS (FROM latest_store), city AS (FROM latest_city)"
    return f"(WITH {override_ctes} FROM ({query}))"


RELEASED_SALES = f"""
WITH {_LATEST_VERSION_CTES}
SELECT rental_id, film_id, store_id, time_id, amount FROM {_apply_revisions_sql(f"WITH {SALES_CTE} FROM sale")}
WHERE film_id IN (SELECT film_id FROM ({SNOWFLAKE_FILM}) UNION SELECT film_id FROM {_apply_revisions_sql(SNOWFLAKE_FILM)})
  AND store_id IN (SELECT store_id FROM ({STORE_DIMENSION}) UNION SELECT store_id FROM {_apply_revisions_sql(STORE_DIMENSION)})
EXCEPT ALL FROM ({SNOWFLAKE_FACT})
"""

_MAIN_CATEGORY_NAME = "list_sort(categories)[1].category_name"

STALE_DIMENSION_ROWS = f"""
WITH {_LATEST_VERSION_CTES},
compared (table_name, row_id, column_name, loaded_value, source_value, source_gone) AS (
    SELECT 'dim_store', store_id, unnest(['city', 'country']), unnest([d.city, d.country]),
           unnest([c.city, c.country]), s.store_id IS NULL
    FROM ({STORE_DIMENSION}) d LEFT JOIN latest_store s USING (store_id) LEFT JOIN latest_city c USING (city_id)
    UNION ALL
    SELECT 'dim_film', film_id, unnest(['film_title', 'category_name']), unnest([film_title, category_name]),
           unnest([title, {_MAIN_CATEGORY_NAME}]), f.film_id IS NULL
    FROM ({STAR_FILM}) LEFT JOIN latest_film f USING (film_id))
FROM compared WHERE rtrim(loaded_value, ' ') IS DISTINCT FROM rtrim(source_value, ' ')
"""


def _point_in_time_sql(table: str) -> str:
    return f"""(
    SELECT * FROM moments JOIN {_versions(table)} ON changed_at <= moment
    QUALIFY row_number() OVER (PARTITION BY {table}_id, moment ORDER BY changed_at DESC, revision_id DESC) = 1)"""


DIMENSION_HISTORY = f"""
WITH moments (moment) AS (
    SELECT changed_at FROM {_versions("store")} UNION SELECT changed_at FROM {_versions("city")}),
state (table_name, row_id, moment, deleted, film_title, category_name, city, country) AS (
    SELECT 'dim_film', film_id, changed_at, deleted, title, {_MAIN_CATEGORY_NAME}, NULL, NULL
    FROM {_versions("film")} QUALIFY row_number() OVER (PARTITION BY film_id, changed_at ORDER BY revision_id DESC) = 1
    UNION ALL
    SELECT 'dim_store', store_id, s.moment, s.deleted, NULL, NULL, c.city, c.country
    FROM {_point_in_time_sql("store")} s
    LEFT JOIN {_point_in_time_sql("city")} c ON c.city_id = s.city_id AND c.moment = s.moment AND NOT c.deleted),
turn AS (
    SELECT *, if(deleted, NULL, [film_title, category_name, city, country]) AS texts FROM state
    QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY table_name, row_id ORDER BY moment))
SELECT table_name, row_id, (count(*) FILTER (NOT deleted) OVER in_time)::INT AS version,
       if(isfinite(moment), moment, NULL) AS valid_from, lead(moment) OVER in_time AS valid_to,
       film_title, category_name, city, country
FROM turn WINDOW in_time AS (PARTITION BY table_name, row_id ORDER BY moment) QUALIFY NOT deleted
"""
