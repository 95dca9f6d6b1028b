"""Reading loosely typed JSON messages with built-in variant functions.

Producers of both topics are lax: ids arrive as numbers or quoted numbers,
counts as decimals, fields go missing. Each message is parsed once into a
VARIANT (``try_parse_json``, which yields NULL on malformed text) and every
field is then extracted with ``try_variant_get``; nothing leaves the JVM.

:func:`parse_once` emits the parsed value through a generator. Catalyst pushes
filters through projections by substituting expressions, which would repeat
the JSON parse once per referenced field; a generator's output cannot be
substituted, so every message is parsed exactly once whatever filters follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON text whose first non-blank character opens an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def parse_once(df: DataFrame, text_col: str, keep: list[str], out: str = "v") -> DataFrame:
    """``keep`` columns plus ``out``, the VARIANT of ``text_col``, computed once
    per row (see the module note) and ``<out>_object``, whether the text is a
    JSON object.

    The parser stops after the first complete value, so the text is parsed as
    the content of an array: it is one value if the array has one element.
    Text that closes the array itself must also parse as a field's value.
    ``out`` is NULL for NULL text and for text that is not exactly one value.
    """
    text = F.col(text_col)
    whole = ~F.contains(text, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    parsed = F.struct(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("_array"), whole.alias("_whole"),
                      F.regexp_like(text, F.lit(_OBJECT_START)).alias(f"{out}_object"))
    single = F.col("_whole") & F.try_variant_get("_array", "$[1]", "variant").isNull()
    value = F.struct(F.when(single, F.try_variant_get("_array", "$[0]", "variant")).alias(out), F.col(f"{out}_object"))
    return df.select(*keep, F.inline(F.array(parsed))).select(*keep, F.inline(F.array(value)))


def is_json_object(variant: Column, object_text: Column) -> Column:
    """True when the text parsed and is a JSON object; false for arrays,
    scalars, JSON null and unparseable or NULL text."""
    return variant.isNotNull() & F.coalesce(object_text, F.lit(False))


def json_field_type(variant: Column, field: str) -> Column:
    """Type name of one top-level field: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID for JSON null, OBJECT<..>, ARRAY<..>; NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))


def _is_number(kind: Column) -> Column:
    return (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")


def loose_long_field(variant: Column, field: str) -> Column:
    """A field read as a 64-bit integer from a JSON integer, a JSON decimal
    (truncated toward zero, 2.9 gives 2) or a quoted integer ("7" gives 7).

    Booleans, objects, arrays, other strings, JSON null, absent fields and
    values outside the 64-bit range give NULL.
    """
    kind = json_field_type(variant, field)
    return F.when(_is_number(kind) | (kind == "STRING"),
                  F.try_variant_get(variant, f"$.{field}", "bigint"))


def strict_long_field(variant: Column, field: str) -> Column:
    """A field read as a 64-bit integer from a JSON integer or a quoted
    integer only; decimals (``7.0`` included) and every other value give
    NULL.

    The variant's type tells integers from decimals: it stores ``7.0`` as a
    decimal whose text is ``7``, so the text alone cannot.
    """
    kind = json_field_type(variant, field)
    return (F.when(kind == "BIGINT", F.try_variant_get(variant, f"$.{field}", "bigint"))
            .when(kind == "STRING",
                  F.try_variant_get(variant, f"$.{field}", "string").try_cast("bigint")))


def text_field(variant: Column, field: str) -> Column:
    """A field as text: strings as they are (case and spaces kept), other
    scalars as their JSON text, JSON null or absence as NULL."""
    return F.try_variant_get(variant, f"$.{field}", "string")
