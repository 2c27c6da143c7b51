"""Decode JSON payloads that are expected to be arrays of records but are often malformed."""

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from quotemill.functions import ColumnLike
from quotemill.functions.instants import parse_epoch_millis, parse_iso_instant
from quotemill.functions.numbers import parse_decimal, parse_int32, parse_whole
from quotemill.schemas import DOUBLE, TIMESTAMP, INT, LONG, TEXT, columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_PARSERS = {
    DOUBLE: parse_decimal,
    INT: parse_int32,
    LONG: parse_whole,
    TIMESTAMP: parse_iso_instant,
}


def is_record_array(body: ColumnLike) -> Column:
    """Return a predicate that is true where ``body`` is a well-formed JSON array of objects, including ``[]``."""
    return _parse_record_array(body, columns(unused=TEXT)).isNotNull()


def decode_records(
    payloads: DataFrame,
    body_col: str,
    schema: StructType,
    *,
    epoch_millis: bool = False,
) -> DataFrame:
    """Explode each payload into one row per record, parsing fields to the types in ``schema``.

    Numbers may be JSON numbers or decimal strings. Timestamps must be ISO-8601 strings with an offset;
    with ``epoch_millis``, JSON numbers are accepted too. Missing or invalid values become null.

    Preserves the payload's other columns and adds ``position`` (the 1-based array index), ``record``
    (the raw field values), ``well_formed`` and ``broken_body``. A malformed or empty payload still
    produces one row, with a null position.
    """
    variant_fields = {
        field.name for field in schema if epoch_millis and field.dataType == TIMESTAMP
    }
    raw_schema = columns(
        **{
            name: VariantType() if name in variant_fields else TEXT
            for name in schema.names
        }
    )
    passthrough_cols = [name for name in payloads.columns if name != body_col]
    records = col("_records")

    def parse_field(field: StructField) -> Column:
        value = col("record")[field.name]
        if field.name in variant_fields:
            text = try_variant_get(value, "$", "string")
            return coalesce(parse_epoch_millis(to_json(value)), parse_iso_instant(text))
        return value if field.dataType == TEXT else _PARSERS[field.dataType](value)

    return (
        payloads.withColumn("_records", _parse_record_array(body_col, raw_schema))
        .withColumns(
            {
                "well_formed": records.isNotNull(),
                "broken_body": when(records.isNull(), col(body_col)),
            }
        )
        .select(
            *passthrough_cols,
            "well_formed",
            "broken_body",
            posexplode_outer(records).alias("position", "record"),
        )
        .withColumns(
            {
                "position": col("position") + 1,
                **{field.name: parse_field(field) for field in schema},
            }
        )
    )


def _parse_record_array(body: ColumnLike, schema: StructType) -> Column:
    """Parse ``body`` as a JSON array of objects, returning null if it is anything else.

    ``from_json`` alone accepts a single object as an array and ignores content after the first value.
    To reject both, the body is wrapped in an envelope and must be followed directly by a sentinel. The envelope
    and sentinel contain a random token, so a stored body cannot close the envelope or forge the sentinel.
    """
    token = f"t{uuid.uuid4().hex}"
    sentinel_field = next(field.name for field in schema if field.dataType == TEXT)
    envelope_schema = columns(**{token: ArrayType(ArrayType(schema))}, damage=TEXT)
    wrapped = concat(
        lit(f'{{"{token}":['), body, lit(f",{json.dumps([{sentinel_field: token}])}]}}")
    )
    parsed = from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)

    def unwrap(envelope: Column) -> Column:
        records = get(envelope[token], 0)
        sentinel = get(get(envelope[token], 1), 0)
        is_valid = (sentinel[sentinel_field] == token) & envelope["damage"].isNull()
        return when(
            is_valid & forall(records, lambda record: record.isNotNull()), records
        )

    # Bind the result to a lambda variable so the optimizer does not repeat the parse for each reference.
    return transform(array(parsed), unwrap)[0]
