"""Strict parsing of JSON objects whose fields can be of any type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def parse_json_object(text: Column | str, *fields: str) -> Column:
    """Parse the given top-level fields into a struct of variants, or null unless `text` is a single JSON object.

    Spark's parser stops after the first value and ignores trailing content. To reject such input,
    the text is wrapped in an array that ends with a sentinel element the parser must reach.
    """
    fields_ddl = ", ".join(f"`{name}`: variant" for name in (*fields, "_closing"))
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"items":['), text, lit(',{"_closing":'), sentinel, lit("}]}")
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl}>>, _error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(result: Column) -> Column:
        has_sentinel = get(result["items"], 1)["_closing"].cast("string") == sentinel
        return when(result["_error"].isNull() & has_sentinel, get(result["items"], 0))

    # Bind the result to a lambda variable so the JSON is parsed only once.
    return get(transform(array(parsed), unwrap), 0)


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_json_integer(value: Column) -> Column:
    """Return a JSON integer (no fraction or exponent) as a decimal, or null for any other value."""
    is_integer = schema_of_variant(value).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")
    return when(is_integer, value.try_cast("decimal(38,0)"))


def parse_json_strings(value: Column) -> Column:
    """Return the string elements of a JSON array in order, or null if the value is not an array."""
    return array_compact(transform(value.try_cast("array<variant>"), json_string))
