"""A small synthetic dataset covering the edge cases that the source tables allow.

Values are drawn from short lists so that ties, duplicates and boundary values are common. Text is deliberately
malformed. IDs include negative and 64-bit values, and timestamps cluster at midnight, month ends and DST transitions.
"""

from datetime import datetime, timedelta
from random import Random

ONE_MICROSECOND = timedelta(microseconds=1)
# Index of the row in each table that a third of all foreign keys reference.
HOT_KEY = 3
_BASE_TIMESTAMPS = (
    "2022-12-31 23:45",
    "2023-01-01",
    "2023-03-12 02:30",
    "2023-06-30 23:40",
    "2023-07-01",
    "2023-11-05 01:30",
)
_TIME_OFFSETS = (
    timedelta(0),
    ONE_MICROSECOND,
    -ONE_MICROSECOND,
    *(timedelta(minutes=minutes) for minutes in (5, 10, 30, 60, 1440, -1440)),
)
_RENTAL_DURATIONS = (
    timedelta(0),
    *(
        timedelta(hours=hours)
        for hours in (-30, 5, 72, 96, 120, 24 * 14, 24 * 114, 24 * 300)
    ),
)
_AMOUNTS = (None, "0.00", "-1.50", "2.99", "2.99", "4.99", "999.99")
_RATES = (None, "0.00", "0.99", "2.99", "4.99", "99.99", "-9.01")
_CATEGORIES = {
    1: "Heist",
    2: "Heist",
    3: "Época" + " " * 30,
    4: "x" * 26,
    5: None,
    -6: "y" * 151,
    2**40: "",
}
_TITLES = (
    *(
        "Action Hero",
        "Quiet REACTION",
        "100% Love",
        "a_b",
        "back\\slash",
        "two\nlines\n",
        "Acción 🎞 灯台",
        "Маяк",
    ),
    *(
        "",
        None,
        "ab",
        "ends in %",
        "Action" + " " * 300,
        "a" * 200 + "action",
        "é" * 255,
        "é" * 256,
        "\\E(.*",
    ),
)
_SEARCHES = (
    *(
        "action",
        "ACTION",
        "a_b",
        r"a\_b",
        "%",
        "_",
        "___",
        "",
        None,
        r"\%",
        "in \\",
        "\\\\",
        r"\action",
        "o_l",
    ),
    *(
        "🎞",
        "n _ 灯",
        "МАЯК",
        "a%a%a%b",
        "hero%action",
        "(.*",
        r"\\E",
        "b",
        "ab",
        "nothing here",
        " ",
        "s_",
    ),
)
_NAMES = (
    "Maruel",
    "Maruel",
    "maruel",
    "Maruel ",
    "",
    None,
    "n" * 45,
    "n" * 46,
    "Pad" + " " * 60,
    "Tab" + "\t" * 45,
)
_PLACES = (
    "Vael",
    "Vael",
    "vael",
    "Vael ",
    "Orn",
    "Tesk",
    "",
    None,
    "p" * 51,
    "Pad" + " " * 60,
)
_DATE_STRINGS = (
    *(
        "2024-01-05",
        " 2024-01-05T10:00:00  ",
        "2023-03-12 02:30:00",
        "2024-02-29 23:59:59.999999",
        "2020-01-01",
        None,
    ),
    *(
        "2023-02-29",
        "2024-01-05 24:00:00",
        "2024-1-5",
        "2024-01-05 10:00",
        "2024-01-05\n",
        "2024-01-05 10:00:00Z",
        "",
    ),
    *(
        "2024-01-05 10:00:00.1234567",
        "2024-01-05 10:00:00.5",
        "٢٠٢٤-01-05",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
)
ROUTINES = ("insert_customer", "register_rental", "register_return", "search_movie")
_PRINCIPALS = (
    "manager",
    "Manager",
    "clerk",
    *(f"team {number}" for number in range(14)),
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        **generator.places(),
        **generator.catalogue(),
        **generator.trade(),
        **generator.desk(),
        **generator.revisions(),
    }


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        sizes = {
            "city": 14,
            "store": 10,
            "staff": 14,
            "film": 50,
            "actor": 25,
            "inventory": 70,
            "customer": 60,
        }
        self.ids = {
            entity: [-1, 0, *range(2, size - 1), 2**40]
            for entity, size in {**sizes, "rental": 500}.items()
        }

    def link(self, entity: str) -> int | None:
        """Return a foreign key to ``entity``: the hot key a third of the time, and occasionally null or orphaned."""
        ids = self.ids[entity]
        return self.random.choices(
            [ids[HOT_KEY], self.pick(ids), None, 1], [33, 59, 4, 4]
        )[0]

    def moment(self, *base_timestamps: str) -> datetime:
        return (
            datetime.fromisoformat(self.pick(base_timestamps or _BASE_TIMESTAMPS))
            + self.pick(_TIME_OFFSETS)
            + self.pick(_TIME_OFFSETS)
        )

    def places(self) -> dict[str, list[dict]]:
        cities = [
            {
                "city_id": city_id,
                "city": self.pick(_PLACES),
                "country_id": self.pick((None, 1, 2, 3, 9)),
                "country": self.pick(_PLACES),
            }
            for city_id in self.ids["city"]
        ]
        stores = [
            {
                "store_id": store_id,
                "address_id": self.pick((None, 5, 7000)),
                "city_id": self.link("city"),
            }
            for store_id in self.ids["store"]
        ]
        staff = [
            {"staff_id": staff_id, "store_id": self.link("store")}
            for staff_id in self.ids["staff"]
        ]
        # Keep the hot-key city, store and staff rows valid so that the loads accept some rows.
        cities[HOT_KEY].update(city="Orn", country_id=2, country="Tesk")
        stores[HOT_KEY].update(city_id=cities[HOT_KEY]["city_id"])
        staff[HOT_KEY].update(store_id=stores[HOT_KEY]["store_id"])
        return {"city": cities, "store": stores, "staff": staff}

    def catalogue(self) -> dict[str, list[dict]]:
        films = [
            {
                "film_id": film_id,
                "title": self.pick(_TITLES),
                "description": self.pick((None, "", "vault ransom", "Reef and GALE")),
                "rental_rate": self.pick(_RATES),
                "categories": self.pick(
                    (
                        None,
                        *(self.categories(size) for size in (0, 1, 1, 1, 1, 1, 2, 3)),
                    )
                ),
            }
            for film_id in self.ids["film"]
        ]
        heist = {"category_id": 1, "category_name": _CATEGORIES[1]}
        films[HOT_KEY].update(
            title="Action Hero", rental_rate="4.99", categories=[heist]
        )
        film_actors = {
            (self.link("actor") or 1, self.link("film") or 1): self.moment()
            for _ in range(200)
        }
        inventory = [
            {
                "inventory_id": inventory_id,
                "film_id": self.link("film"),
                "store_id": self.link("store"),
                "last_update": self.pick((None, self.moment())),
            }
            for inventory_id in self.ids["inventory"]
        ]
        inventory[HOT_KEY].update(film_id=films[HOT_KEY]["film_id"])
        return {
            "film": films,
            "actor": [
                {"actor_id": actor_id, **self.names()} for actor_id in self.ids["actor"]
            ],
            "film_actor": [
                {"actor_id": a, "film_id": f, "last_update": ts}
                for (a, f), ts in film_actors.items()
            ],
            "inventory": inventory,
        }

    def categories(self, size: int) -> list[dict]:
        category_ids = self.random.sample(list(_CATEGORIES), size)
        return [
            {"category_id": key, "category_name": _CATEGORIES[key]}
            for key in category_ids
        ]

    def names(self) -> dict:
        return {"first_name": self.pick(_NAMES), "last_name": self.pick(_NAMES)}

    def person(self) -> dict:
        email_suffix = self.random.randrange(25)
        phone_suffix = self.random.randrange(25)
        return {
            **self.names(),
            "store_id": self.link("store"),
            "email": self.pick(
                (
                    None,
                    "none",
                    f"é{email_suffix}@example.com",
                    f" É{email_suffix}@EXAMPLE.com ",
                )
            ),
            "phone": self.pick(
                (
                    None,
                    "000-000",
                    f"555-01{phone_suffix:02}",
                    f"(555) 01 {phone_suffix:02}",
                )
            ),
        }

    def parties(self) -> dict:
        return {
            f"{entity}_id": self.link(entity)
            for entity in ("inventory", "customer", "staff")
        }

    def trade(self) -> dict[str, list[dict]]:
        rental_dates = {
            rental: self.moment(*_BASE_TIMESTAMPS, "2023-12-28", "2023-12-29")
            for rental in self.ids["rental"]
        }
        rentals = [
            {
                "rental_id": rental,
                **self.parties(),
                "rental_date": start if self.random.random() < 0.95 else None,
                "return_date": self.pick(
                    (
                        None,
                        *(
                            start + self.pick(_RENTAL_DURATIONS) + offset
                            for offset in _TIME_OFFSETS[:3]
                        ),
                    )
                ),
                "last_update": self.moment(),
            }
            for rental, start in rental_dates.items()
        ]
        # Make the hot-key rental a valid sale, and leave many rentals referenced by return requests open.
        rentals[HOT_KEY].update(
            staff_id=self.ids["staff"][HOT_KEY],
            inventory_id=self.ids["inventory"][HOT_KEY],
        )
        rentals[HOT_KEY].update(return_date=self.moment())
        for rental in rentals[20:50]:
            rental["return_date"] = None
        payments = [
            {
                "rental_id": rental,
                "customer_id": self.link("customer"),
                "amount": self.pick(_AMOUNTS),
                "payment_date": self.pick(
                    (self.moment(), rental_dates.get(rental, self.moment()))
                )
                + self.pick(_TIME_OFFSETS),
            }
            for rental in (self.link("rental") for _ in range(1200))
        ]
        customers = [
            {
                "customer_id": customer_id,
                **self.person(),
                "address_id": address_id,
                "city_id": self.link("city"),
            }
            for address_id, customer_id in enumerate(self.ids["customer"])
        ]
        return {
            "rental": rentals,
            "payment": self.with_repeats(payments),
            "rental_customer": customers,
        }

    def desk(self) -> dict[str, list[dict]]:
        requests = [
            {
                "request_id": request_id,
                "request_type": self.pick(
                    (
                        *ROUTINES,
                        *ROUTINES,
                        "register_return",
                        "close_till",
                        "unknown",
                        None,
                    )
                ),
                "caller": self.pick(
                    (*_PRINCIPALS, "deputy", "deputy", "senior", "stranger", None)
                ),
                "called_at": self.moment(
                    "2024-01-01", "2024-01-20", "2023-03-12 02:30"
                ),
                **self.person(),
                **self.parties(),
                "city_name": self.pick((*_PLACES, "New Orn", "Old Orn")),
                "country_name": self.pick((*_PLACES, "North Tesk", "South Tesk")),
                "rental_date": self.pick(_DATE_STRINGS),
                "rental_id": self.pick(
                    (
                        self.link("rental"),
                        self.pick(self.ids["rental"][:50]),
                        2**40 + self.random.randrange(70),
                    )
                ),
                "search_text": self.pick(_SEARCHES),
            }
            for request_id in (-5, *range(0, 3000, 3), 2**41)
        ]
        return {
            "desk_request": self.with_repeats(requests),
            "access_rule": self.with_repeats(self.rules()),
        }

    def revisions(self) -> dict[str, list[dict]]:
        """Generate out-of-order revisions for most IDs and the nonexistent ID 1, skewed toward the hot key."""
        snapshots = [{**self.places(), **self.catalogue()} for _ in range(3)]
        return {
            f"{entity}_revision": [
                {
                    **row,
                    f"{entity}_id": self.link(entity) or 1,
                    "revision_id": revision_id,
                    "changed_at": self.pick(
                        (self.moment("2024-03-10 02:30"), "2024-02-01", "2024-04-01")
                    ),
                    "deleted": self.random.random() < 0.15,
                }
                for revision_id, row in enumerate(
                    row for snapshot in snapshots for row in snapshot[entity]
                )
            ]
            # Ensure the latest revision of the hot key is valid.
            + [
                {
                    **snapshots[0][entity][HOT_KEY],
                    "revision_id": -1,
                    "changed_at": "2024-06-01",
                    "deleted": False,
                }
            ]
            for entity in ("film", "store", "city")
        }

    def rules(self) -> list[dict]:
        principals = (*_PRINCIPALS, None)
        object_kinds = ("function", "function", "procedure", "table", None)
        objects = [
            *zip(
                ("procedure", "function", "function", "function"), ROUTINES, strict=True
            ),
            *(
                ("procedure", "close_till"),
                ("table", "close_till"),
                ("function", None),
                (None, "search_movie"),
            ),
        ]
        memberships = [
            {
                "entry_type": "member",
                "principal": self.pick(principals),
                "parent_role": self.pick((*principals, "manager")),
            }
            for _ in range(24)
        ]
        grants = [
            {
                "entry_type": "grant",
                "principal": self.pick((*principals, "manager", "manager")),
                "privilege": self.pick(
                    ("EXECUTE", "EXECUTE", "ALL", "SELECT", "execute", None)
                ),
                "object_kind": self.pick(object_kinds),
                "object_name": self.pick(
                    (*ROUTINES, "close_till", "dropped", None, None)
                ),
            }
            for _ in range(80)
        ]
        object_rules = [
            {"entry_type": "object", "object_kind": kind, "object_name": name}
            for kind, name in objects
        ]
        # The manager role can execute every routine. One of its logins has a second role and one makes no requests.
        grants += [
            {
                "entry_type": "grant",
                "principal": "manager",
                "privilege": "ALL",
                "object_kind": kind,
            }
            for kind in ("function", "procedure")
        ]
        roles = (
            ("deputy", "manager"),
            ("idle", "manager"),
            ("senior", "manager"),
            ("senior", "team 0"),
        )
        logins = [
            {"entry_type": "member", "principal": login, "parent_role": role}
            for login, role in roles
        ]
        return memberships + logins + grants + object_rules

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(with_duplicates, len(with_duplicates))
