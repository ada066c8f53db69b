"""Strict JSON access built on Spark's VARIANT type.

``from_json`` coerces some mismatched values and drops a whole row on others, so fields are read from a
parsed variant and checked against their JSON type: a count written as a string reads as null, and an
absent key is told apart from an explicit ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _keep_repeated_keys() -> None:
    """Let an object that repeats a key parse, the last value winning, instead of losing the text around it."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column | str) -> Column:
    """Parse one JSON value to a VARIANT; null for null input and for text that is anything but one value.

    The parser ignores what follows a complete value, so the text is read as the first of two elements.
    """
    _keep_repeated_keys()
    text = F.col(text) if isinstance(text, str) else text
    both = elements(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"#end"]'))))
    return F.when(F.size(both) == 2, both[0])


def page_elements(text: Column | str) -> Column:
    """The elements of a text that is one JSON array, as variants; null for anything else.

    Each element is a variant of its own, so the size limit of a variant binds elements, not whole pages.
    """
    _keep_repeated_keys()
    text = F.col(text) if isinstance(text, str) else text
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',["#end"]]')), "array<array<variant>>")
    return F.when(F.size(both) == 2, both[0])


def kind(value: Column) -> Column:
    """JSON type of a variant: object, array, string, integer, number, boolean or null.

    SQL NULL (an absent key, or unparsable text) gives SQL NULL.
    """
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BIGINT", F.lit("integer"))
            .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("number"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .otherwise(F.lower(schema)))


def field(value: Column, key: str) -> Column:
    """The variant under ``key`` of an object; SQL NULL when the key is absent or value not an object."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def as_integer(value: Column, sql_type: str = "bigint") -> Column:
    """The value when it is a JSON integer that fits ``sql_type``, else null."""
    return F.when(kind(value) == "integer", F.try_variant_get(value, "$", sql_type))


def as_string(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind(value) == "string", F.try_variant_get(value, "$", "string"))


def as_string_array(value: Column) -> Column:
    """The value when it is a JSON array of strings and nulls, else null."""
    others = F.exists(elements(value), lambda e: ~F.coalesce(F.schema_of_variant(e), F.lit("VOID")).isin("STRING", "VOID"))
    return F.when((kind(value) == "array") & ~others, F.try_variant_get(value, "$", "array<string>"))


def elements(value: Column) -> Column:
    """The elements of a JSON array as variants; null when the value is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def integer_or_default(value: Column, key: str, default: int, sql_type: str = "int") -> Column:
    """Integer field with a default for an absent key; explicit null or a wrong type give null."""
    sub = field(value, key)
    return F.when(sub.isNull(), F.lit(default).cast(sql_type)).otherwise(as_integer(sub, sql_type))


def string_or_default(value: Column, key: str, default: str | None) -> Column:
    """String field with a default for an absent key; explicit null or a wrong type give null."""
    sub = field(value, key)
    return F.when(sub.isNull(), F.lit(default).cast("string")).otherwise(as_string(sub))
