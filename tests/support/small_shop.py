"""A synthetic rental chain dataset, small enough to compute expected results by hand."""

HEIST = {"category_id": 1, "category_name": "Heist"}
DRAMA = {"category_id": 2, "category_name": "Drama"}


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def small_shop_tables() -> dict[str, list[dict]]:
    return {
        "city": make_rows(
            "city_id city country_id country",
            (1, "Orn", 1, "Tesk"),
            (2, "Vael", 2, "Ulm"),
            (3, "Vael", 3, "Ir"),
        ),
        "store": make_rows("store_id address_id city_id", (1, 1, 1), (2, 2, 2)),
        "staff": make_rows("staff_id store_id", (1, 1), (2, 2)),
        "rental_customer": make_rows(
            "customer_id address_id first_name", (1, 1, "Ana")
        ),
        "film": make_rows(
            "film_id title rental_rate categories",
            (1, "Action Hero", "2.99", [HEIST]),
            (2, "Quiet Reaction", "0.99", [DRAMA]),
            (3, "100% Love", "4.99", [DRAMA]),
            (4, "No Shelf", "0.99", []),
        ),
        "actor": make_rows(
            "actor_id first_name last_name", (1, "Ana", "Ruiz"), (2, "Ben", "Cole")
        ),
        "film_actor": make_rows("actor_id film_id", (1, 2), (2, 1), (1, 1)),
        "inventory": make_rows(
            "inventory_id film_id store_id", (1, 2, 1), (2, 1, 1), (50, 3, 2)
        ),
        # Rental 4 was never paid; rentals 5 and 6 are open.
        "rental": make_rows(
            "rental_id rental_date inventory_id customer_id staff_id return_date",
            (1, "2005-05-24 10:00", 2, 1, 1, "2005-05-26 09:00"),
            (2, "2005-05-25 10:00", 1, 1, 2, "2005-05-27 12:00"),
            (3, "2006-01-30 10:00", 2, 1, 1, "2006-02-02 11:00"),
            (4, "2005-06-01 10:00", 1, 1, 1, "2005-06-02 10:00"),
            (5, "2023-04-28 10:00", 2, 1, 1, None),
            (6, "2023-04-28 10:00", 50, 1, 2, None),
        ),
        "payment": make_rows(
            "rental_id amount",
            (1, "2.99"),
            (1, "1.00"),
            (2, "0.99"),
            (3, "4.99"),
            (5, "2.99"),
        ),
    }


def make_return_requests(*requests: tuple[int, int | None, str]) -> list[dict]:
    """Build rental return requests from ``(request_id, rental_id, called_at)`` tuples."""
    return [
        {**row, "request_type": "register_return"}
        for row in make_rows("request_id rental_id called_at", *requests)
    ]
