"""Strict parsing and validation of dealer JSON messages into credit requests.

Each message is first parsed directly into typed columns, which is enough for valid messages. If
that fails, it is parsed again with every field as a variant. Variants are several times slower, but
they preserve each field's original JSON type, which identifies the invalid field.
"""

import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from lendwheel.policy import DEFAULT_INCOME_TYPE, STANDARD_POLICY
from lendwheel.sources.schemas import (
    BOOLEAN,
    CREDIT_REQUESTS_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    build_schema,
)

# Messages are ordered by arrival time, then by message ID.
MESSAGE_ORDER_COLUMNS = ("received_at", "message_id")

_PAYLOAD_FIELD_TYPES = {
    field.name: field.dataType
    for field in CREDIT_REQUESTS_SCHEMA
    if field.name != "submitted_at"
}
_VARIANT_FIELD_TYPES = dict.fromkeys(_PAYLOAD_FIELD_TYPES, VariantType())
# Spark accepts any JSON value for a string column, so string fields are variants in both passes.
_TYPED_FIELD_TYPES = _VARIANT_FIELD_TYPES | {
    name: dtype for name, dtype in _PAYLOAD_FIELD_TYPES.items() if dtype != TEXT
}
_VARIANT_TYPE_NAMES = {
    TEXT: "STRING",
    BOOLEAN: "BOOLEAN",
    INT: "BIGINT",
    LONG: "BIGINT",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_request_messages(
    messages: DataFrame, default_term: int = STANDARD_POLICY.default_term
) -> DataFrame:
    """Add the request columns and a ``fault`` error code, which is null for valid messages.

    The codes are ``NOT_A_JSON_OBJECT``, ``BAD_VALUE:<field>`` and ``MISSING_REQUEST_ID``. Strings
    are not coerced to other types, unknown fields are ignored, and duplicate keys use the last
    value. A missing or null term, repossession flag or income type is filled with its default.
    """
    payload = F.col("payload")
    typed = F.col("_typed")
    variants = F.col("_variants")
    abs_values = [
        F.abs(typed[name])
        for name, dtype in _PAYLOAD_FIELD_TYPES.items()
        if dtype == DOUBLE
    ]
    all_finite = _is_finite(F.greatest(F.lit(0.0), *abs_values))
    parsed_df = (
        messages.transform(_parse_json_payload, "_typed", payload, _TYPED_FIELD_TYPES)
        .withColumn("_typed", F.when(all_finite, typed))
        .transform(
            _parse_json_payload,
            "_variants",
            F.when(typed.isNull(), payload),
            _VARIANT_FIELD_TYPES,
        )
    )

    field_values, field_errors = {}, []
    for name, data_type in _PAYLOAD_FIELD_TYPES.items():
        if data_type == TEXT:
            variant = F.coalesce(typed[name], variants[name])
            field_values[name] = _cast_variant(variant, data_type)
        else:
            variant = variants[name]
            field_values[name] = F.coalesce(
                typed[name], _cast_variant(variant, data_type)
            )
        is_invalid = variant.isNotNull() & F.isnull(name) & ~F.is_variant_null(variant)
        field_errors.append(F.when(is_invalid, f"BAD_VALUE:{name}"))
    error_code = F.coalesce(
        F.when(typed.isNull() & variants.isNull(), "NOT_A_JSON_OBJECT"),
        F.get(F.array_compact(F.array(*field_errors)), 0),
        F.when(F.isnull("request_id"), "MISSING_REQUEST_ID"),
    )

    defaults = {
        "term_months": default_term,
        "previous_repo": False,
        "income_type": DEFAULT_INCOME_TYPE,
    }
    return (
        parsed_df.withColumns(field_values)
        .withColumns({"submitted_at": F.col("received_at"), "fault": error_code})
        .selectExpr(*messages.columns, *CREDIT_REQUESTS_SCHEMA.names, "fault")
        .fillna(defaults)
    )


def _parse_json_payload(
    rows: DataFrame, name: str, payload: Column, members: Mapping[str, DataType]
) -> DataFrame:
    """Add the payload as a struct, or null unless it is exactly one JSON object of the given types.

    ``from_json`` ignores anything after the first value. To detect trailing content, the payload is
    wrapped between two sentinels, hashes that it cannot forge, and both must be parsed at their
    expected positions.
    """
    sentinel = F.xxhash64(payload).cast(TEXT)
    prefix = F.concat(F.lit('{"parts":[{"_seal":"'), sentinel, F.lit('"},'))
    suffix = F.concat(F.lit(',{"_seal":"'), sentinel, F.lit('"}]}'))
    schema = build_schema(
        parts=ArrayType(build_schema(**members, _seal=TEXT)), unreadable=TEXT
    )
    envelope = F.from_json(
        F.concat(prefix, payload, suffix), schema, _STRICT_JSON_OPTIONS
    )

    header, body, trailer = (F.get(f"{name}.parts", position) for position in range(3))
    sentinels_match = (header["_seal"] == sentinel) & (trailer["_seal"] == sentinel)
    is_valid = sentinels_match & F.isnull(f"{name}.unreadable")
    return rows.withColumn(name, envelope).withColumn(name, F.when(is_valid, body))


def _cast_variant(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a type mismatch or out-of-range value."""
    variant_type = F.schema_of_variant(variant)
    value = variant.try_cast(data_type)
    if data_type == DOUBLE:
        return F.when(
            variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") & _is_finite(value), value
        )
    return F.when(variant_type == _VARIANT_TYPE_NAMES[data_type], value)


def _is_finite(number: Column) -> Column:
    return F.abs(number) <= sys.float_info.max
