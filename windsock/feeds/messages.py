"""The flat JSON messages on the two topics: encoding, decoding and the rules they must meet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    length,
    lit,
    struct,
    to_json,
    when,
)

from windsock.functions import json_values
from windsock.functions.flights import dedup_key, schedule_time
from windsock.functions.times import format_iso_timestamp, parse_iso_timestamp
from windsock.operators.frames import evaluate_once, repartition_for_parsing
from windsock.schemas import RESPONSE_ENTRY_COLUMNS, to_ddl

# Why a message is refused. Where several reasons apply, the first is reported.
REJECTION_REASONS = (
    "malformed",
    "missing_key",
    "null_required",
    "bad_text",
    "bad_time",
    "bad_number",
)


@dataclass(frozen=True)
class Field:
    """One key of a message, which must be present even where its value may be null.

    A 'whole' number may have any size, while an 'int' must also fit 32 bits.
    """

    name: str
    kind: Literal["text", "time", "number", "whole", "int"]
    max_length: int | None = None
    required: bool = False

    @property
    def is_numeric(self) -> bool:
        return self.kind not in ("text", "time")

    @property
    def bad_value_reason(self) -> str:
        return "bad_number" if self.is_numeric else f"bad_{self.kind}"

    def convert(self, column: str) -> Column:
        """The typed value of a sent string or double; null if the field cannot hold it."""
        sent = col(column)
        match self.kind:
            case "time":
                return parse_iso_timestamp(column)
            case "number":
                return when(json_values.is_finite(sent), sent)
            case "whole":
                return when(json_values.is_whole(sent), sent)
            case "int":
                return when(json_values.fits_int(sent), sent.cast("int"))
        return when(length(sent) <= self.max_length, sent) if self.max_length else sent


WEATHER_FIELDS = (
    Field("city", "text", max_length=50, required=True),
    Field("latitude", "number"),
    Field("longitude", "number"),
    Field("temperature", "number"),
    Field("windspeed", "number"),
    Field("winddirection", "number"),
    Field("weathercode", "int"),
    Field("timestamp", "time", required=True),
)
FLIGHT_FIELDS = (
    Field("flight_number", "text", max_length=20),
    Field("airline", "text", max_length=100),
    Field("origin_iata", "text", max_length=10),
    Field("destination_iata", "text", max_length=10),
    Field("scheduled_departure", "time"),
    Field("scheduled_arrival", "time"),
    Field("status", "text", max_length=30),
    Field("queried_airport", "text", max_length=10, required=True),
    Field("fetched_at", "time", required=True),
)
FEED_FIELDS = {"weather": WEATHER_FIELDS, "flight": FLIGHT_FIELDS}
# The typed model of a reading allows no null, but knows nothing of the table's size limits.
STRICT_WEATHER_FIELDS = tuple(
    Field(field.name, "whole" if field.kind == "int" else field.kind, required=True)
    for field in WEATHER_FIELDS
)


def encode(rows: DataFrame, fields: Sequence[Field]) -> Column:
    """The fields of a row as UTF-8 JSON, with explicit nulls and times to the microsecond."""
    types = dict(rows.dtypes)
    values = (
        (
            format_iso_timestamp(field.name).alias(field.name)
            if types[field.name] == "timestamp"
            else field.name
        )
        for field in fields
    )
    return to_json(struct(*values), {"ignoreNullFields": "false"}).cast("binary")


def decode_unvalidated(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the fields of messages that `encode` made, unchecked and with times left as text."""
    types = {"text": "string", "time": "string", "int": "int"}
    schema = to_ddl({field.name: types.get(field.kind, "double") for field in fields})
    parsed = messages.withColumn(
        "sent", from_json(col("payload").cast("string"), schema)
    )
    return parsed.select(*messages.columns, "sent.*")


def decode(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column per field, and the `reason` and `field_name` of a message's first fault.

    Both are null for a valid message. A field that is missing or faulty is null.
    """
    states = expr("""transform(
        if(tokens IS NULL, NULL, array(tokens.*)),
        token -> CASE WHEN token IS NULL THEN 'missing' WHEN is_variant_null(token) THEN 'null' END
    )""")
    read = _parse_payloads(repartition_for_parsing(messages, "msg_offset"), fields)
    return _cast_and_validate(read, fields, states).drop("sent", "tokens")


def validate(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Like `decode`, for fields that are columns already. Refused rows keep those in `sent`."""
    names = [field.name for field in fields]
    states = array(*(expr(f"nvl2(sent.{name}, NULL, 'null')") for name in names))
    packed = rows.withColumn("sent", struct(*names)).drop(*names)
    checked = _cast_and_validate(packed, fields, states)
    return checked.withColumn("sent", expr("if(reason IS NULL, NULL, sent)"))


def filter_accepted(checked: DataFrame) -> DataFrame:
    """The rows that have no `reason` to be refused."""
    return checked.filter("reason IS NULL").drop("reason", "field_name")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """All the other rows."""
    return checked.filter("reason IS NOT NULL")


def rejected_entries(validated: DataFrame, feed: str) -> DataFrame:
    """The response entries that `validate` refused, each with the message it would have made."""
    sent = filter_rejected(validated).select(
        *RESPONSE_ENTRY_COLUMNS, "reason", "field_name", "sent.*"
    )
    return sent.withColumns(
        {"feed": lit(feed), "payload": encode(sent, FEED_FIELDS[feed])}
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """`decode` for the weather topic, with the time under its staging name."""
    return decode(messages, WEATHER_FIELDS).withColumnRenamed(
        "timestamp", "event_timestamp"
    )


def decode_sightings(messages: DataFrame) -> DataFrame:
    """`decode` for the flight topic."""
    return decode(messages, FLIGHT_FIELDS)


def decode_flight_observations(messages: DataFrame) -> DataFrame:
    """The valid flight messages that have a `dedup_key`, with that key."""
    timed = filter_accepted(decode_sightings(messages)).filter(
        schedule_time().isNotNull()
    )
    return timed.withColumn("dedup_key", dedup_key())


def _parse_payloads(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add `sent`, a struct of strings and doubles that is null for a malformed payload.

    One parse settles every field that has a value of the right JSON type. Only a message with any
    other field is parsed again, into the struct of variants `tokens`.
    """
    typed = ", ".join(
        f"{f.name}: {'double' if f.is_numeric else 'string'}" for f in fields
    )
    untyped = ", ".join(f"{field.name}: variant" for field in fields)
    settled, values = [], []
    for field in fields:
        value = col(f"parsed.{field.name}")
        token = col(f"tokens.{field.name}")
        if field.kind == "text":
            value = when(~json_values.maybe_not_string(value), value)
        recover = (
            json_values.number_value if field.is_numeric else json_values.string_value
        )
        settled.append(value.alias(field.name))
        values.append(
            coalesce(f"settled.{field.name}", recover(token)).alias(field.name)
        )
    in_doubt = expr(" OR ".join(f"settled.{field.name} IS NULL" for field in fields))
    text = json_values.decode_utf8(col("payload"))
    return (
        messages.withColumn("parsed", json_values.parse_object(text, typed))
        .withColumn("settled", struct(*settled))
        .withColumn("tokens", when(in_doubt, json_values.parse_object(text, untyped)))
        .withColumn(
            "sent", when(col("tokens").isNotNull() | ~in_doubt, struct(*values))
        )
        .drop("parsed", "settled")
    )


def _cast_and_validate(
    rows: DataFrame, fields: Sequence[Field], states: Column
) -> DataFrame:
    """Type the fields of `sent`. `states` lists per field whether it was 'missing' or 'null'."""
    values = {field.name: field.convert(f"sent.{field.name}") for field in fields}
    for name, data_type in rows.select("sent.*").dtypes:
        if data_type == "timestamp":
            values[name] = col(f"sent.{name}")
    reasons, names, tests = zip(*_build_validation_rules(fields))
    first_fault = " ".join(
        f"WHEN {test} THEN {index}" for index, test in enumerate(tests)
    )
    converted = rows.withColumns({**values, "states": states})
    checked = evaluate_once(
        converted, typed=struct(*values), fault=expr(f"CASE {first_fault} END")
    )
    return checked.select(
        *rows.columns,
        "typed.*",
        get(lit(list(reasons)), "fault").alias("reason"),
        get(lit(list(names)), "fault").alias("field_name"),
    )


def _build_validation_rules(
    fields: Sequence[Field],
) -> list[tuple[str, str | None, str]]:
    """The reason, field name and SQL test of every possible fault, in order of precedence."""
    faults = [("malformed", None, "sent IS NULL")]
    for index, field in enumerate(fields):
        name = field.name
        was_null = f"states[{index}] <=> 'null'"
        faults.append(("missing_key", name, f"states[{index}] = 'missing'"))
        faults.append(
            (field.bad_value_reason, name, f"{name} IS NULL AND NOT {was_null}")
        )
        if field.required:
            faults.append(("null_required", name, was_null))
    return sorted(faults, key=lambda fault: REJECTION_REASONS.index(fault[0]))
