"""Explicit schemas for the operational tables. Schemas are never inferred from the files."""

SOURCE_SCHEMAS = {
    "rental": """
        rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint,
        staff_id bigint, return_date timestamp_ntz, last_update timestamp_ntz""",
    "payment": "rental_id bigint, customer_id bigint, amount decimal(5,2), payment_date timestamp_ntz",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz",
    "film": """
        film_id bigint, title string, description string, release_year int, rental_rate decimal(4,2),
        categories array<struct<category_id: bigint, category_name: string>>""",
    "actor": "actor_id bigint, first_name string, last_name string",
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "rental_customer": """
        customer_id bigint, store_id bigint, first_name string, last_name string, email string,
        address_id bigint, address string, address2 string, district string, city_id bigint,
        postal_code string, phone string, active int, last_update timestamp_ntz""",
    "staff": "staff_id bigint, store_id bigint",
    "store": """
        store_id bigint, address_id bigint, address string, address2 string, district string,
        city_id bigint, postal_code string, phone string""",
    "city": "city_id bigint, city string, country_id bigint, country string",
    "desk_request": """
        request_id bigint, request_type string, caller string, called_at timestamp_ntz,
        store_id bigint, first_name string, last_name string, email string, address string,
        address2 string, district string, city_name string, country_name string, postal_code string,
        phone string, rental_date string, inventory_id bigint, customer_id bigint, staff_id bigint,
        rental_id bigint, search_text string""",
    "access_rule": """
        entry_type string, principal string, parent_role string, privilege string,
        object_kind string, object_name string""",
}

# Each of these tables has a revision table that holds later versions as full rows, in arrival order.
REVISED_TABLES = ("film", "store", "city")
SOURCE_SCHEMAS |= {
    f"{name}_revision": f"revision_id bigint, changed_at timestamp_ntz, deleted boolean, {SOURCE_SCHEMAS[name]}"
    for name in REVISED_TABLES
}

ADDRESS_COLUMNS = (
    "address_id",
    "address",
    "address2",
    "district",
    "city_id",
    "postal_code",
    "phone",
)

# The write timestamp column of each table that grows over time.
WRITE_TIME_COLUMNS = {
    "rental": "last_update",
    "payment": "payment_date",
    "film_actor": "last_update",
}

# Desk request types, as stored in desk_request.request_type.
SIGN_UP = "insert_customer"
RENT = "register_rental"
RETURN = "register_return"
SEARCH = "search_movie"
