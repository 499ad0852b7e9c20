"""Strict, typed JSON parsing that runs in the JVM.

Objects are represented as ``map<string, variant>``. On a JSON type mismatch, every converter returns
null instead of coercing the value or failing.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparkdocs.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    fully_matches,
)

OBJECT_TYPE = "map<string,variant>"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

# Keep the last value of a duplicate key. By default, Spark treats such objects as malformed JSON.
DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Set :data:`DUPLICATE_KEYS_CONF` for the rest of the session, since lazily executed plans depend on it."""
    for key, value in DUPLICATE_KEYS_CONF.items():
        spark.conf.set(key, value)


def parse_value(text: ColumnOrName, sql_type: str = "variant") -> Column:
    """Parse ``text`` as exactly one JSON value of ``sql_type``, or return null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by its hash, and accepted only if that hash is the second element.
    Call :func:`allow_duplicate_keys` on the session first.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return evaluate_once(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "long") == sentinel,
            F.try_variant_get(pair, "$[0]", sql_type),
        ),
    )


def parse_object(text: ColumnOrName) -> Column:
    """Parse ``text`` into a map, or return null unless it is exactly one JSON object."""
    return parse_value(text, OBJECT_TYPE)


def parse_json_lines(body: ColumnOrName) -> Column:
    """Parse JSON Lines into one element per non-blank line, with null for lines that are not valid objects."""
    lines = F.filter(
        F.split(F.coalesce(body, F.lit("")), "\n"), lambda line: line.rlike(r"\S")
    )
    return F.transform(lines, lambda line: parse_object(line))


def as_object(value: Column) -> Column:
    return value.try_cast(OBJECT_TYPE)


def as_string(value: Column) -> Column:
    return _as_string_if_type(value, "STRING")


def as_integer(value: Column) -> Column:
    """Convert an integer literal to a long. Numbers outside the 64-bit range are clamped, whatever their notation."""
    variant_type = F.schema_of_variant(value)
    number = value.try_cast("double")
    overflows = variant_type.rlike("^(DECIMAL|DOUBLE)") & (F.abs(number) >= 2.0**63)
    clamped = F.when(number > 0, 2**63 - 1).otherwise(-(2**63))
    return F.when(variant_type == "BIGINT", value.try_cast("long")).when(
        overflows, clamped
    )


def get_at_path(value: Column, keys: Column) -> Column:
    """Return the nested value at the path ``keys``, or null if the path does not exist."""
    return F.aggregate(keys, value, lambda acc, key: as_object(acc)[key])


def decimal_text(text: Column) -> Column:
    """Parse a string in plain decimal notation as a double, or return null."""
    return F.when(fully_matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def lenient_double(value: Column) -> Column:
    """Convert a number, or a string in plain decimal notation, to a double."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double")).otherwise(
        evaluate_once(as_string(value), decimal_text)
    )


def lenient_long(value: Column) -> Column:
    """Convert a quoted or unquoted integer of up to 18 digits to a long."""
    return _cast_if_matches(
        _as_string_if_type(value, "BIGINT", "STRING"), "-?[0-9]{1,18}", "long"
    )


def lenient_boolean(value: Column) -> Column:
    """Convert a quoted or unquoted ``true`` or ``false`` to a boolean."""
    return _cast_if_matches(
        _as_string_if_type(value, "BOOLEAN", "STRING"), "true|false", "boolean"
    )


def lenient_date(value: Column) -> Column:
    """Convert a valid ``yyyy-mm-dd`` string to a date."""
    return _cast_if_matches(
        as_string(value), "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"
    )


LENIENT_CONVERTERS = {
    "string": as_string,
    "double": lenient_double,
    "long": lenient_long,
    "boolean": lenient_boolean,
    "date": lenient_date,
}


def _as_string_if_type(value: Column, *variant_types: str) -> Column:
    return F.when(
        F.schema_of_variant(value).isin(*variant_types), value.try_cast("string")
    )


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return evaluate_once(
        text,
        lambda value: F.when(fully_matches(value, pattern), value.try_cast(sql_type)),
    )
