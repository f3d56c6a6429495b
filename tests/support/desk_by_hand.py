"""Reference implementation of the desk jobs that processes requests sequentially in plain Python."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache


def matches_like(title: str | None, search_text: str | None) -> bool:
    """Match ``title`` against the case-insensitive LIKE pattern ``%search_text%``, character by character."""
    if title is None or search_text is None:
        return False

    @cache
    def matches(remaining: str, pattern: str) -> bool:
        if not pattern:
            return not remaining
        if pattern[0] == "%":
            return any(
                matches(remaining[offset:], pattern[1:])
                for offset in range(len(remaining) + 1)
            )
        if pattern[0] == "\\":
            return remaining[:1] == pattern[1] and matches(remaining[1:], pattern[2:])
        return (
            bool(remaining)
            and pattern[0] in ("_", remaining[0])
            and matches(remaining[1:], pattern[1:])
        )

    return matches(title.lower(), f"%{search_text.lower()}%")


class ReferenceDesk:
    def __init__(self, tables: dict[str, list[dict]]):
        self.rules = tables["access_rule"]
        self.films = {film["film_id"]: film for film in tables["film"]}
        self.copies = {item["inventory_id"]: dict(item) for item in tables["inventory"]}
        self.rentals = {
            rental["rental_id"]: dict(rental) for rental in tables["rental"]
        }
        self.cities = [(city["city_id"], city["city"]) for city in tables["city"]]
        self.countries = [
            (c["country_id"], c["country"])
            for c in tables["city"]
            if c["country_id"] is not None
        ]
        self.last_customer = max(
            customer["customer_id"] for customer in tables["rental_customer"]
        )
        self.last_address = max(
            row["address_id"] or 0
            for row in tables["store"] + tables["rental_customer"]
        )
        self.new_accounts = []
        self.country_of_new_city = {}

    def run(self, request_log: list[dict]) -> dict[int, dict]:
        """Deduplicate requests, process them in ID order and return the responses keyed by request ID."""
        requests = {request["request_id"]: request for request in request_log}
        return {
            request_id: self.answer(requests[request_id])
            for request_id in sorted(requests)
        }

    def answer(self, request: dict) -> dict:
        handlers = {
            "insert_customer": self.sign_up,
            "register_rental": self.lend,
            "register_return": self.take_back,
            "search_movie": self.search,
        }
        if not self.may_run(request["caller"], request["request_type"]):
            return {"status": "denied"}
        if request["request_type"] not in handlers:
            return {"status": "not_applied"}
        return {"status": "ok", **handlers[request["request_type"]](request)}

    def may_run(self, caller: str | None, routine: str | None) -> bool:
        if caller is None or routine is None:
            return False
        memberships, grants, objects = (
            [rule for rule in self.rules if rule["entry_type"] == kind]
            for kind in ("member", "grant", "object")
        )
        roles = [caller]
        for role in roles:
            roles += {
                rule["parent_role"] for rule in memberships if rule["principal"] == role
            } - {None, *roles}
        object_kinds = {
            rule["object_kind"] for rule in objects if rule["object_name"] == routine
        } & {"function", "procedure"}
        return any(
            grant["principal"] in roles
            and grant["privilege"] in ("EXECUTE", "ALL")
            and grant["object_kind"] in object_kinds
            and grant.get("object_name") in (routine, None)
            for grant in grants
        )

    def sign_up(self, request: dict) -> dict:
        initial_city_count = len(self.cities)
        country_id = _get_or_create_place(self.countries, request["country_name"])
        city_id = _get_or_create_place(self.cities, request["city_name"])
        if len(self.cities) > initial_city_count:
            self.country_of_new_city[city_id] = country_id
        self.last_customer += 1
        self.last_address += 1
        self.new_accounts.append(
            (self.last_customer, self.last_address, city_id, country_id)
        )
        return {"customer_id": self.last_customer}

    def lend(self, request: dict) -> dict:
        try:
            rental_date = (
                None
                if request["rental_date"] is None
                else _parse_timestamp(request["rental_date"].strip(" "))
            )
        except ValueError:
            return {"status": "bad_timestamp"}
        rental_id = max(self.rentals) + 1
        self.rentals[rental_id] = {
            **request,
            "rental_id": rental_id,
            "rental_date": rental_date,
            "return_date": None,
        }
        return {"rental_id": rental_id}

    def take_back(self, request: dict) -> dict:
        response = {"rental_id": request["rental_id"]}
        rental = self.rentals.get(request["rental_id"])
        if rental is None:
            return {**response, "status": "unknown_rental"}
        if rental["return_date"]:
            return {**response, "status": "already_returned"}
        item = self.copies.get(rental["inventory_id"], {})
        rate = self.films.get(item.get("film_id"), {}).get("rental_rate")
        overdue = (
            request["called_at"]
            - (rental["rental_date"] or request["called_at"])
            - timedelta(days=3)
        )
        fee = None if rate is None else max(overdue.days, 0) * Decimal(rate)
        if fee is not None and abs(fee) > Decimal("999.99"):
            return {**response, "status": "fee_overflow"}
        rental["return_date"] = item["last_update"] = request["called_at"]
        return {**response, "fee": fee}

    def search(self, request: dict) -> dict:
        return {
            "matches": sum(
                matches_like(film["title"], request["search_text"])
                for film in self.films.values()
            )
        }


def _get_or_create_place(places: list[tuple[int, str | None]], name: str | None) -> int:
    matching_ids = [
        place_id
        for place_id, place_name in places
        if name is not None and place_name == name
    ]
    if matching_ids:
        return min(matching_ids)
    places.append((max(place_id for place_id, _ in places) + 1, name))
    return places[-1][0]


def _parse_timestamp(text: str) -> datetime:
    format_mask = re.sub("[0-9]", "9", text).replace("T", " ")
    if (
        not re.fullmatch(r"9999-99-99( 99:99:99(\.9{1,6})?)?", format_mask)
        or text[11:13] == "24"
    ):
        raise ValueError(text)
    return datetime.fromisoformat(text)
