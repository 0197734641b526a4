"""Test message and response validation and rejection reasons. Corrupt inputs are synthetic."""

from __future__ import annotations

import json

from tests.support import (
    ABSENT,
    make_archive_body,
    make_board_flight,
    make_current_body,
    flight_payload,
    create_df,
    make_message,
    make_response,
    collect_tuples,
    weather_payload,
)
from windsock.feeds import flights
from windsock.feeds.messages import decode_readings, decode_sightings
from windsock.feeds.responses import parse_boards, parse_weather_responses
from windsock.quality.quarantine import find_strict_violations


def create_messages_df(spark, payloads):
    return create_df(
        spark, "weather_messages", [make_message(*pair) for pair in enumerate(payloads)]
    )


def collect_ordered(df, order_by, *columns):
    return collect_tuples(df.orderBy(order_by), *columns)


def test_weather_message_rejection_reasons(spark):
    valid_payload = weather_payload()
    cases = [
        (valid_payload, None, None),
        (b" \n" + valid_payload + b"\n", None, None),
        (weather_payload(extra={"city": None}, unparsed=1, items=[]), None, None),
        (weather_payload(temperature=None, city=""), None, None),
        (weather_payload(city="𝔸" * 50), None, None),
        (weather_payload(city="17"), None, None),
        (weather_payload(city="[not a list]"), None, None),
        (None, "malformed", None),
        (b"", "malformed", None),
        (b"null", "malformed", None),
        (b"17", "malformed", None),
        (valid_payload[:-1], "malformed", None),
        (valid_payload + b" x", "malformed", None),
        (valid_payload + valid_payload, "malformed", None),
        (valid_payload + b"," + valid_payload, "malformed", None),
        (valid_payload + b",null]} junk", "malformed", None),
        (valid_payload + b',null],"x":[0', "malformed", None),
        (valid_payload + b'],"items":[' + valid_payload, "malformed", None),
        (b"[" + valid_payload + b"]", "malformed", None),
        (valid_payload.replace(b'"', b"'"), "malformed", None),
        (valid_payload.replace(b"Aru", b"\xe9ru"), "malformed", None),
        (weather_payload(temperature=float("nan")), "malformed", None),
        (b"{}", "missing_key", "city"),
        (
            weather_payload(windspeed=ABSENT, Windspeed=1, city=None),
            "missing_key",
            "windspeed",
        ),
        (weather_payload(timestamp=None, city=5), "null_required", "timestamp"),
        (weather_payload(city="x" * 51, timestamp="TBD"), "bad_text", "city"),
        (weather_payload(city=17), "bad_text", "city"),
        (weather_payload(city=True), "bad_text", "city"),
        (weather_payload(city=["Aru"]), "bad_text", "city"),
        (weather_payload(timestamp=1772964000, latitude=""), "bad_time", "timestamp"),
        (weather_payload(latitude=" 1", longitude="12,5"), "bad_number", "latitude"),
        (weather_payload(temperature="NaN"), "bad_number", "temperature"),
        (weather_payload(temperature=True), "bad_number", "temperature"),
        (valid_payload.replace(b"20.5", b"1e999"), "bad_number", "temperature"),
        (weather_payload(weathercode=3.5), "bad_number", "weathercode"),
        (weather_payload(weathercode=2**31), "bad_number", "weathercode"),
    ]
    decoded_df = decode_readings(create_messages_df(spark, [case[0] for case in cases]))
    assert (
        collect_ordered(decoded_df, "msg_offset", "payload", "reason", "field_name")
        == cases
    )


def test_coerces_numeric_strings_and_integral_doubles(spark):
    payload = weather_payload(
        temperature="-1.5e1", windspeed=None, weathercode=3.0, latitude="7"
    )
    columns = ("temperature", "windspeed", "weathercode", "latitude", "longitude")
    decoded_df = decode_readings(create_messages_df(spark, [payload]))
    assert collect_tuples(decoded_df, *columns) == [(-15.0, None, 3, 7.0, 2.5)]


def test_flight_message_errors_are_prioritized_by_reason_then_field(spark):
    cases = [
        (flight_payload(scheduled_departure=None, airline=None), None, None),
        (flight_payload(scheduled_departure=""), "bad_time", "scheduled_departure"),
        (
            flight_payload(scheduled_departure="TBD", status="s" * 31),
            "bad_text",
            "status",
        ),
        (flight_payload(airline=1, origin_iata="o" * 11), "bad_text", "airline"),
        (flight_payload(airline=1, fetched_at=None), "null_required", "fetched_at"),
        (flight_payload(queried_airport=None, status=ABSENT), "missing_key", "status"),
    ]
    decoded_df = decode_sightings(
        create_messages_df(spark, [case[0] for case in cases])
    )
    assert (
        collect_ordered(decoded_df, "msg_offset", "payload", "reason", "field_name")
        == cases
    )


def test_strict_validation_rejects_nulls_but_has_no_size_limits(spark):
    payloads = [
        weather_payload(city="x" * 51, weathercode=2**40),
        weather_payload(temperature=None, city=ABSENT, weathercode=1.5),
        b"[]",
    ]
    validated_df = find_strict_violations(create_messages_df(spark, payloads))
    assert collect_ordered(validated_df, "msg_offset", "is_valid", "violations") == [
        (True, ""),
        (False, "city,temperature,weathercode"),
        (False, "payload"),
    ]


def test_weather_response_rejection_reasons(spark):
    cases = [
        ("current", 200, make_current_body(), None),
        ("current", 304, make_current_body(temperature=None, weathercode=None), None),
        ("archive", 200, make_archive_body(weathercode=[1, 2, 3]), None),
        ("archive", 200, make_archive_body(time=[]), None),
        ("archive", 200, make_archive_body(time=["TBD", "17"]), None),
        ("current", None, make_current_body(), "no_answer"),
        ("current", 400, make_current_body(), "http_error"),
        ("current", 200, None, "malformed"),
        ("current", 200, make_current_body() + "x", "malformed"),
        ("forecast", 200, "<html>", "malformed"),
        ("forecast", 200, make_current_body(), "wrong_shape"),
        ("archive", 200, make_current_body(), "wrong_shape"),
        ("current", 200, '{"current_weather": null}', "wrong_shape"),
        ("current", 200, make_current_body(windspeed=ABSENT), "wrong_shape"),
        ("current", 200, make_current_body(windspeed="3"), "wrong_shape"),
        ("current", 200, make_current_body(weathercode=2**31), "wrong_shape"),
        ("archive", 200, make_archive_body(windspeed_10m=[1]), "wrong_shape"),
        ("archive", 200, make_archive_body(time=[], weathercode=ABSENT), "wrong_shape"),
        ("archive", 200, make_archive_body(weathercode=[1, 2.5]), "wrong_shape"),
        (
            "archive",
            200,
            make_archive_body(time=["2026-03-07T10:00", None]),
            "wrong_shape",
        ),
        ("archive", 200, make_archive_body(time=[1772964000]), "wrong_shape"),
    ]
    responses = [
        make_response(n, body, endpoint, status=status)
        for n, (endpoint, status, body, _) in enumerate(cases)
    ]
    parsed_df = parse_weather_responses(
        create_df(spark, "weather_responses", responses * 2)
    )
    expected = [(reason, body if reason else None) for _, _, body, reason in cases]
    assert collect_ordered(parsed_df, "response_id", "reason", "body") == expected


def test_board_with_trailing_text_is_malformed(spark):
    responses_df = create_df(
        spark,
        "flight_responses",
        [make_response(1, "{},null]} <html>"), make_response(2, "{}")],
    )
    assert collect_ordered(parse_boards(responses_df), "response_id", "reason") == [
        ("malformed",),
        (None,),
    ]


def test_board_rejection_reasons_and_usage_units(spark):
    cases = [
        ({}, None, 0),
        ({"departures": None, "arrivals": [{}, {"departure": None}]}, None, 2),
        ({"departures": [make_board_flight(number="17", origin="1234")]}, None, 1),
        ({"departures": [make_board_flight(number=17)]}, "wrong_shape", None),
        ({"arrivals": [make_board_flight(origin=["AAAA"])]}, "wrong_shape", None),
        ({"departures": [make_board_flight(airline="Quill")]}, "wrong_shape", None),
        ({"departures": [None]}, "wrong_shape", None),
        ({"departures": make_board_flight()}, "wrong_shape", None),
        ("", "malformed", None),
    ]
    responses = [
        make_response(response_id, case[0]) for response_id, case in enumerate(cases)
    ]
    parsed_df = parse_boards(create_df(spark, "flight_responses", responses))
    assert collect_ordered(parsed_df, "response_id", "reason", "units") == [
        case[1:] for case in cases
    ]


def test_board_entries_are_indexed_before_route_filter(spark):
    body = {
        "arrivals": [make_board_flight(number="third")],
        "departures": [
            make_board_flight("BBBB", "AAAA"),
            make_board_flight(number="second", airline=None),
        ],
    }
    boards_df = parse_boards(
        create_df(spark, "flight_responses", [make_response(1, body)])
    )
    routes_df = create_df(spark, "tracked_routes", [("AAAA", "BBBB")] * 2)
    tracked_flights_df = flights.filter_tracked_routes(
        flights.explode_board_flights(boards_df), routes_df
    )
    assert collect_ordered(
        tracked_flights_df, "entry_index", "entry_index", "flight_number", "airline"
    ) == [
        (1, "second", None),
        (2, "third", "Quill"),
    ]
