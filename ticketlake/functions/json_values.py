"""Type-aware JSON parsing that preserves distinctions ``from_json`` alone loses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a single- or double-quoted string, capturing the opening quote and the remainder. The
# closing quote is optional and nothing backtracks, so matching stays linear on truncated input.
_QUOTED_STRING_PATTERN = r"""(["'])((?<=")(?:[^"\\]++|\\.)*+"?|(?:[^'\\]++|\\.)*+'?)"""
_STRING_MARKER = "s"

# Matches a well-formed string that isn't a key, any other string, or a number's trailing digits.
_STRUCTURE_PATTERN = "|".join(
    (
        r"""(")(?>[^\x00-\x1f"\\]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+(")(?!\s*:)""",
        r"""("(?>[^"\\]+|\\.)*+"?|'(?>[^'\\]+|\\.)*+'?)""",
        r"(?<=[1-9])\d+",
    )
)


def integer_or_null(variant: Column, data_type: str = "bigint") -> Column:
    """Return the value if it is a JSON integer that fits ``data_type``, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast(data_type))


def string_or_null(variant: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def outline(text: Column) -> Column:
    """Reduce JSON text to its structure by emptying string values and truncating numbers.

    Keys, value types and syntax errors are preserved. Many messages map to the same outline.
    """
    return F.regexp_replace(text, _STRUCTURE_PATTERN, "$1$2$3")


def parse_object_fields(text: Column) -> Column:
    """Parse the top-level fields of a JSON object, or return null for any other input.

    Use ``field_name`` and ``value_kind`` to read the entries. In a map of strings, ``7`` and
    ``"7"`` are indistinguishable, so every string is prefixed with a marker before parsing. The
    first character of each value then identifies its type. Duplicate keys keep their last value.
    """
    marked = F.regexp_replace(text, _QUOTED_STRING_PATTERN, f"$1{_STRING_MARKER}$2")
    parsed = F.from_json(marked, "map<string, string>")
    # Binding the map to a lambda argument makes Spark parse the text only once.
    return F.transform(F.array(parsed), _deduplicate_fields)[0]


def field_name(field: Column) -> Column:
    """Return the key of a ``parse_object_fields`` entry, without the string marker."""
    return F.substr(field["key"], F.lit(len(_STRING_MARKER) + 1))


def value_kind(field: Column) -> Column:
    """Return the JSON type of a ``parse_object_fields`` entry. Integers have no size limit."""
    value = field["value"]
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def _deduplicate_fields(fields: Column) -> Column:
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
