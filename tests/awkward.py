"""Synthetic low-cardinality test data with many ties, duplicates and boundary cases.

Some payloads and response bodies are intentionally corrupt.
"""

from __future__ import annotations

import random
from datetime import date

from tests.support import (
    ABSENT,
    make_archive_body,
    utc_timestamp,
    make_board_flight,
    make_current_body,
    make_flight,
    flight_payload,
    make_message,
    make_reading,
    make_response,
    weather_payload,
)

CITIES = [
    "Aru",
    "Aru",
    "Aru",
    "aru",
    "Aru ",
    "",
    'Bel, "Old"',
    "Café",
    "Cafe\u0301",
    "𝔸" * 50,
]
OVERLENGTH_CITY = "L" * 51
TRACKED_CITIES = ["Aru", "", "Café", "Mute", OVERLENGTH_CITY]
AIRPORT_CODES = [
    "AAAA",
    "AAAA",
    "AAAA",
    "BBBB",
    "BBBB",
    "CCCC",
    "1234",
    "aaaa",
    "",
    None,
]
AIRLINES = ["Quill", "Quill", "QUILL", "", None]
FLIGHT_NUMBERS = ["Q 1", "Q 2", "17", "", None]
STATUSES = ["Expected", "Canceled", "Canceled", "Cancelled", "Canceled ", None]
TEMPERATURES = [1.0, 1.01, -1.0, -1.01, 1.005, -1.005, 0.0, 40.0, 39.999, 41.5, None]
WINDS = [0.0, 7.5, 59.9, 60.0, 72.125, None]
WEATHER_CODES = [0, 3, 61, 95, None]
TIMES = [
    "02-28 23:59:59.999999",
    "03-01 00:00",
    "03-06 23:30",
    "03-07 00:00",
    "03-07 23:30",
    "03-08 00:00",
    "03-08 02:30",
    "03-08 04:00",
    "03-08 05:00",
    "03-08 05:30",
    "03-08 05:30:00.000001",
    "03-08 17:00",
]
TIMESTAMP_STRINGS = [
    "2026-03-08 05:30Z",
    "2026-03-08T11:00+05:30",
    "2026-03-08T05:30:00.000001",
    "2026-03-08T02:30:00",
    "2026-03-07T21:00:00.50-03:00",
    "2026-03-01T00:00",
    "2026-02-28T23:00",
]
INSERTED_AT_VALUES = [
    utc_timestamp("03-07 12:29:59.999999"),
    utc_timestamp("03-07 12:30"),
    utc_timestamp("03-08 05:01"),
    None,
]
HUGE_ID = 2**62


def generate_edge_case_inputs(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    partially_valid_response = make_response(
        -99, make_archive_body(time=["TBD", "2026-03-07T10:00"]), "archive"
    )
    return {
        "weather_raw": [_random_reading(rng, id_) for id_ in _random_ids(rng, 300)],
        "flight_raw": [_random_flight(rng, id_) for id_ in _random_ids(rng, 300)],
        "weather_messages": [
            make_message(id_, _random_weather_payload(rng), rng.choice(TIMES))
            for id_ in _random_ids(rng, 200)
        ],
        "flight_messages": [
            make_message(id_, _random_flight_payload(rng))
            for id_ in _random_ids(rng, 400)
        ],
        "weather_responses": _with_duplicates(
            [
                partially_valid_response,
                *(_random_weather_response(rng, id_) for id_ in _random_ids(rng, 90)),
            ]
        ),
        "flight_responses": _with_duplicates(
            [_random_board_response(rng, id_) for id_ in _random_ids(rng, 90)]
        ),
        "api_usage_tracker": [
            (5, "skyfeed", "boards", date(2026, 2, 28), 3, 0, None),
            (
                9,
                "skyfeed",
                "boards",
                date(2026, 3, 1),
                4,
                99_950,
                utc_timestamp("03-01 12:00"),
            ),
            (
                2,
                "other",
                "boards",
                date(2026, 1, 1),
                0,
                0,
                utc_timestamp("01-01 12:00"),
            ),
        ],
        "tracked_cities": [(city, 1.5, -2.25) for city in TRACKED_CITIES],
        "tracked_airports": [
            ("AAAA", "Aru"),
            ("BBBB", "Aru"),
            ("CCCC", None),
            ("1234", ""),
        ],
        "tracked_routes": [
            ("AAAA", "BBBB"),
            ("AAAA", "BBBB"),
            ("AAAA", "AAAA"),
            ("1234", "AAAA"),
        ],
    }


def _random_ids(rng, count: int) -> list[int]:
    base_ids = rng.sample(range(-50, 3 * count), count)
    return [id_ + rng.choice([0, 0, 2**40, HUGE_ID]) for id_ in base_ids]


def _with_duplicates(rows: list) -> list:
    return rows + rows[:5] + rows[-1:] * 30


def _random_reading(rng, id_: int) -> dict:
    return make_reading(
        id_,
        rng.choice(CITIES),
        rng.choice(TIMES),
        latitude=rng.choice([1.5, 1.5, 1.6, None]),
        longitude=rng.choice([2.5, None]),
        temperature=rng.choice(TEMPERATURES),
        windspeed=rng.choice(WINDS),
        weathercode=rng.choice(WEATHER_CODES),
        inserted_at=rng.choice(INSERTED_AT_VALUES),
    )


def _random_flight_fields(rng) -> dict:
    return {
        "flight_number": rng.choice(FLIGHT_NUMBERS),
        "airline": rng.choice(AIRLINES),
        "origin_iata": rng.choice(AIRPORT_CODES),
        "destination_iata": rng.choice(AIRPORT_CODES),
        "status": rng.choice(STATUSES),
    }


def _random_flight(rng, id_: int) -> dict:
    return make_flight(
        id_,
        rng.choice([*TIMES, None, None, None, None]),
        rng.choice([*TIMES[-3:], None]),
        fetched_at=utc_timestamp(rng.choice(TIMES)),
        inserted_at=rng.choice(INSERTED_AT_VALUES),
        **_random_flight_fields(rng),
    )


def _build_maybe_corrupt_payload(rng, build_payload, fields: dict) -> bytes | None:
    while rng.random() < 0.2:
        fuzz_values = [
            ABSENT,
            None,
            "",
            "TBD",
            "12,5",
            "2.50",
            3.0,
            1e5,
            True,
            [1],
            "x" * 101,
        ]
        fields[rng.choice(list(fields))] = rng.choice(fuzz_values)
    payload = build_payload(**fields)
    invalid_utf8 = payload.replace(b"a", b"\xe9")
    corrupt_payloads = [
        None,
        payload[:-9],
        payload + b"{}",
        b"[%s]" % payload,
        invalid_utf8,
    ]
    return rng.choice(corrupt_payloads) if rng.random() < 0.08 else payload


def _random_weather_payload(rng) -> bytes | None:
    fields = {
        "city": rng.choice(CITIES),
        "temperature": rng.choice(TEMPERATURES),
        "windspeed": rng.choice(WINDS),
        "weathercode": rng.choice([*WEATHER_CODES, -(2**31), 2**31 - 1, 2**31]),
        "timestamp": rng.choice(TIMESTAMP_STRINGS),
    }
    return _build_maybe_corrupt_payload(rng, weather_payload, fields)


def _random_flight_payload(rng) -> bytes | None:
    fields = {
        **_random_flight_fields(rng),
        "scheduled_departure": rng.choice([*TIMESTAMP_STRINGS[:4], None]),
        "scheduled_arrival": rng.choice([*TIMESTAMP_STRINGS, None, None]),
        "queried_airport": rng.choice(["AAAA", "BBBB"]),
        "fetched_at": rng.choice(TIMESTAMP_STRINGS),
    }
    return _build_maybe_corrupt_payload(rng, flight_payload, fields)


def _random_response(rng, id_: int, body, endpoint: str, location: str) -> dict:
    if rng.random() < 0.15:
        body = rng.choice(
            [None, "", "<html>", "[]", "{}", '{"departures": 1, "hourly": null}']
        )
    status = rng.choice([200] * 8 + [399, 400, None])
    return make_response(id_, body, endpoint, location, status, rng.choice(TIMES))


def _random_weather_response(rng, id_: int) -> dict:
    endpoint = rng.choice(
        ["current", "current", "archive", "archive", "archive", "forecast"]
    )
    body = make_current_body(temperature=rng.choice([*TEMPERATURES, ABSENT]))
    if endpoint == "archive":
        times = rng.choices(
            [*TIMESTAMP_STRINGS, "2026-02-30T10:00", None],
            k=rng.choice([0, 1, 2, 2, 3]),
        )
        body = make_archive_body(
            time=times, temperature_2m=rng.choices(TEMPERATURES, k=3)
        )
    return _random_response(
        rng,
        id_,
        body,
        endpoint,
        rng.choice([*CITIES, OVERLENGTH_CITY, OVERLENGTH_CITY]),
    )


def _random_board_response(rng, id_: int) -> dict:
    def random_flights() -> list | None:
        flights = [
            make_board_flight(
                rng.choice(AIRPORT_CODES),
                rng.choice(AIRPORT_CODES),
                rng.choice([*TIMESTAMP_STRINGS[:3], "TBD", None]),
                number=rng.choice([*FLIGHT_NUMBERS, "9" * 21, ABSENT]),
                status=rng.choice(STATUSES),
                airline=rng.choice([{"name": rng.choice(AIRLINES)}, None]),
            )
            for _ in range(rng.randrange(9))
        ]
        return rng.choice([flights, flights, None])

    body = {"arrivals": random_flights(), "departures": random_flights()}
    return _random_response(
        rng, id_, body, rng.choice(["boards", "v2"]), rng.choice(AIRPORT_CODES[:-1])
    )
