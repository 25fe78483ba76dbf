"""Pure-Python reference parsers for messages and feed lines, used to verify the Spark jobs."""

import json
import math
from datetime import date

from lendwheel.sources.order_lines import TYPED_ORDERS_SCHEMA
from lendwheel.sources.schemas import CREDIT_REQUESTS_SCHEMA

_TYPE_CHECKS = {
    "string": lambda value: type(value) is str,
    "boolean": lambda value: type(value) is bool,
    "double": lambda value: type(value) in (int, float) and math.isfinite(value),
    "integer": lambda value: type(value) is int and -(2**31) <= value < 2**31,
    "long": lambda value: type(value) is int and -(2**63) <= value < 2**63,
}
_FIELD_VALIDATORS = {
    field.name: _TYPE_CHECKS[field.dataType.typeName()]
    for field in CREDIT_REQUESTS_SCHEMA[:-1]
}
_DEFAULTS = {"term_months": 60, "previous_repo": False, "income_type": "W2"}


def first_valid_requests(messages):
    """Return the earliest valid row for each request, keyed by its source message ID."""
    requests, seen_ids = {}, set()
    for message in sorted(
        messages, key=lambda row: (row["received_at"], row["message_id"])
    ):
        try:
            payload = json.loads(message["payload"])
            fields = {
                name: payload[name]
                for name in _FIELD_VALIDATORS
                if payload.get(name) is not None
            }
        except (ValueError, AttributeError):
            continue
        is_valid = "request_id" in fields and all(
            _FIELD_VALIDATORS[name](fields[name]) for name in fields
        )
        if is_valid and fields["request_id"] not in seen_ids:
            seen_ids.add(fields["request_id"])
            metadata = {"submitted_at": message["received_at"]}
            requests[message["message_id"]] = (
                dict.fromkeys(_FIELD_VALIDATORS) | _DEFAULTS | fields | metadata
            )
    return requests


def parse_order_line(line):
    """Parse a feed line into a typed order, or return ``None`` if the line is invalid."""
    try:
        order = {
            field.name: _parse_value(text, field.dataType.typeName()) if text else None
            for field, text in zip(TYPED_ORDERS_SCHEMA, _fields(line), strict=True)
        }
    except ValueError:
        return None
    return order if order["order_id"] else None


def _fields(line):
    pending = None
    for fragment in line.split(","):
        pending = fragment if pending is None else f"{pending},{fragment}"
        if pending.count('"') % 2:
            continue
        text = pending[1:-1].replace('""', '"') if '"' in pending else pending
        if '"' in pending and pending != '"' + text.replace('"', '""') + '"':
            raise ValueError("stray quote")
        yield text
        pending = None
    if pending is not None:
        raise ValueError("unclosed quote")


def _parse_value(text, type_name):
    if type_name == "string":
        return text
    if type_name == "date":
        value = date.fromisoformat(text)
        is_valid = value.isoformat() == text
    else:
        value = float(text) if type_name == "double" else int(text)
        digits = text.removeprefix("-").split(".")
        is_valid = (
            text.isascii()
            and all(map(str.isdigit, digits))
            and _TYPE_CHECKS[type_name](value)
        )
    if not is_valid:
        raise ValueError(text)
    return value
