"""Parse JSON Lines reviews against the declared schema, entirely in the JVM.

Parsing directly to the declared types would hide bad data: Spark coerces any value to a string, drops a
boolean in an integer field, and ignores trailing content after the first object. Each field is therefore
parsed as a variant, which preserves its JSON type, and then cast using explicit rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    regexp_substr,
    when,
    xxhash64,
)

from playgauge.sources.tables import REVIEW_FIELDS

# Schema of the intermediate ``record`` struct, with every review field as a variant.
RECORD_FIELDS = ", ".join(f"{name} variant" for name in REVIEW_FIELDS)
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def parse_json(lines: DataFrame) -> DataFrame:
    """Add a ``record`` struct of the declared fields, which is null unless the line is exactly one JSON object.

    To detect trailing content, the line is wrapped in a JSON array and followed by its own checksum.
    The checksum is the second element only if the line ends where its object does.
    """
    line, checksum = col("line"), xxhash64("line")
    wrapped_json = concat(lit("["), line, lit(',{"_checksum":'), checksum, lit("}]"))
    elements = from_json(
        wrapped_json, f"array<struct<{RECORD_FIELDS}, _checksum string>>", _OPTIONS
    )
    is_valid = (array_size("_members") == 2) & (
        get("_members", 1)["_checksum"] == checksum.cast("string")
    )
    # Besides NaN, Infinity and -Infinity, Spark accepts three spellings that no JSON writer emits. Reject those.
    has_inf_token = line.contains("INF") | line.contains("+Infinity")
    is_valid &= ~(
        has_inf_token & regexp_replace(line, _JSON_STRING, "").rlike(r"INF|\+Infinity")
    )
    # explode blocks predicate pushdown, so each line is parsed once instead of again for every filter on the result.
    parsed_df = lines.withColumn("_members", explode(array(elements)))
    return parsed_df.withColumn("record", when(is_valid, get("_members", 0))).drop(
        "_members"
    )


def is_valid_record() -> Column:
    """Check whether a parsed line is exactly one JSON object."""
    return col("record").isNotNull()


def is_missing(field: str) -> Column:
    """Check whether a field is absent or null. Objects with duplicate keys fail variant parsing but are not missing."""
    raw_text = when(col("line").rlike(r"(?s)\{.*\{"), _raw_field_text(field))
    return coalesce(_json_type(field) == "VOID", raw_text.isNull())


def is_string(field: str) -> Column:
    """Check whether a field is a JSON string, including a quoted number."""
    return _json_type(field) == "STRING"


def is_number(field: str) -> Column:
    """Check whether a field is an unquoted number, including NaN and Infinity."""
    return _json_type(field).rlike(r"\A(BIGINT|DOUBLE|DECIMAL)")


def is_int(field: str) -> Column:
    """Check whether a field is an integer literal that fits in 32 bits."""
    return (_json_type(field) == "BIGINT") & _try_cast_field(field, "int").isNotNull()


def typed_columns(integers_as_text: bool = True) -> list[Column]:
    """Return the nine review fields as typed columns, with null for type mismatches. ``early_access`` is 0 or 1.

    With ``integers_as_text``, an integer in a string field, such as an unquoted product ID, is cast to a string.
    """

    def to_string(field: str) -> Column:
        if not integers_as_text:
            return when(is_string(field), _try_cast_field(field, "string"))
        # Beyond 64 bits, a variant cannot distinguish integers from decimals, so check the raw text.
        big_integer = regexp_substr(_raw_field_text(field), lit(r"\A-?[0-9]+\z"))
        string_value = when(
            _json_type(field).isin("STRING", "BIGINT"), _try_cast_field(field, "string")
        )
        return string_value.when(is_number(field), big_integer)

    def to_flag(field: str) -> Column:
        int_value = _try_cast_field(field, "int")
        return when(
            _json_type(field).isin("BOOLEAN", "BIGINT") & int_value.isin(0, 1),
            int_value,
        )

    converters = {
        "string": to_string,
        "boolean": to_flag,
        "int": lambda field: when(is_int(field), _try_cast_field(field, "int")),
        "double": lambda field: when(
            is_number(field), _try_cast_field(field, "double")
        ),
    }
    return [
        converters[data_type](name).alias(name)
        for name, data_type in REVIEW_FIELDS.items()
    ]


def _json_type(field: str) -> Column:
    return expr(f"schema_of_variant(record.{field})")


def _raw_field_text(field: str) -> Column:
    """Return a field's raw text. This parses the line again, so use it only for rare cases."""
    return from_json("line", f"{field} string", _OPTIONS)[field]


def _try_cast_field(field: str, data_type: str) -> Column:
    return expr(f"try_cast(record.{field} AS {data_type})")
