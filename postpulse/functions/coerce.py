"""Variant-based field coercion for loosely typed JSON.

Listing payloads are parsed to VARIANT so that an absent key, a JSON null
and a value of an unexpected type stay distinguishable, which ``from_json``
cannot do. The helpers here reproduce the scraper's field rules
(Python-style ``int``, ``float``, ``bool`` and epoch conversion) as
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Epoch seconds a calendar time can hold (years 1 to 9999).
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799


# A decimal number as text, the way Python's float() reads it.
NUMBER_TEXT = r"(?i)^\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)\s*$"


def whole_json(text: Column | str) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else, or NULL.

    ``try_parse_json`` stops after the first value. Inside brackets, whatever
    follows the value becomes a second element or breaks the array; only text
    that closes the bracket itself gets through, and as an object's member it
    does not. Of a repeated key, the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text) if isinstance(text, str) else text
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    closes = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNull()
    return F.when((F.size(items) == 1) & ~(F.contains(text, F.lit("]")) & closes), F.get(items, F.lit(0)))


def field(v: Column, name: str) -> Column:
    """The VARIANT at ``$.name`` (SQL NULL when the key is absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """Upper-case type name of a VARIANT: BIGINT, DECIMAL(..), STRING, OBJECT<..>, VOID."""
    return F.schema_of_variant(v)


def _known(cond: Column) -> Column:
    """A type test that is false, never NULL, for a missing value."""
    return F.coalesce(cond, F.lit(False))


def is_json_null(v: Column) -> Column:
    return _known(F.is_variant_null(v))


def is_object(v: Column, k: Column | None = None) -> Column:
    return _known((kind(v) if k is None else k).startswith("OBJECT"))


def is_array(v: Column, k: Column | None = None) -> Column:
    return _known((kind(v) if k is None else k).startswith("ARRAY"))


def is_text(v: Column, k: Column | None = None) -> Column:
    return _known((kind(v) if k is None else k) == "STRING")


def is_boolean(v: Column, k: Column | None = None) -> Column:
    return _known((kind(v) if k is None else k) == "BOOLEAN")


def is_number(v: Column, k: Column | None = None) -> Column:
    k = kind(v) if k is None else k
    return _known(
        k.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | k.startswith("DECIMAL")
    )


def as_text(v: Column) -> Column:
    """Text of a VARIANT: strings as is, other values as their JSON text."""
    return F.try_variant_get(v, "$", "string")


def loose_int(v: Column) -> Column:
    """Python ``int(x)`` within 32 bits: numbers truncate, booleans are 0/1,
    whole-number text parses; anything else (or overflow) is NULL."""
    return F.try_variant_get(v, "$", "int")


def loose_double(v: Column, k: Column | None = None) -> Column:
    """Python ``float(x)``: numbers, booleans and numeric text; else NULL."""
    text = F.try_variant_get(v, "$", "string")
    return F.when(~is_text(v, k) | text.rlike(NUMBER_TEXT), F.try_variant_get(v, "$", "double"))


def truthy(v: Column, k: Column | None = None) -> Column:
    """Python truthiness of a present JSON value (absent and null are false)."""
    k = kind(v) if k is None else k
    text = F.try_variant_get(v, "$", "string")
    num = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(k == "STRING", F.length(text) > 0)
        .when(is_number(v, k), num != 0)
        .when(k.startswith("ARRAY"), text != "[]")
        .when(k.startswith("OBJECT"), text != "{}")
        .otherwise(F.lit(False))
    )


def epoch_micros(v: Column, k: Column | None = None) -> Column:
    """Epoch seconds (number or boolean) as whole microseconds, NULL when
    the value is text, null or outside the calendar range."""
    k = kind(v) if k is None else k
    secs = F.try_variant_get(v, "$", "decimal(38,6)")
    in_range = secs.between(F.lit(EPOCH_MIN), F.lit(EPOCH_MAX))
    numeric = is_number(v, k) | is_boolean(v, k)
    boolean_secs = F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0))
    value = F.when(is_boolean(v, k), boolean_secs.cast("decimal(38,6)")).otherwise(secs)
    return F.when(numeric & (is_boolean(v, k) | in_range), (value * 1000000).cast("bigint"))


def staged_fields(df: DataFrame, doc: str, names: list[str], prefix: str) -> DataFrame:
    """Add ``<prefix>v_<name>`` (the VARIANT at ``$.name`` of ``doc``) and
    ``<prefix>k_<name>`` (its type name) for each name.

    All fields are taken in one pass over the document, and later rules find
    each in a column instead of parsing its path again in every branch that
    mentions it.
    """
    wanted = f"struct<{', '.join(f'`{n}`: variant' for n in names)}>"
    taken = df.select("*", F.try_variant_get(F.col(doc), "$", wanted).alias(f"{prefix}fields"))
    fields = taken.select(*df.columns, *[F.col(f"{prefix}fields")[n].alias(f"{prefix}v_{n}") for n in names])
    return fields.select("*", *[kind(F.col(f"{prefix}v_{n}")).alias(f"{prefix}k_{n}") for n in names])
