"""Decode JSON text without leaving the JVM.

Feed and log payloads are parsed once into Spark's VARIANT type. The type of a
field (string, number, object, null) is read back with ``schema_of_variant``,
so a price written as the string ``"1.5"`` can be told apart from the number
``1.5`` and from ``true``. All of this is built-in SQL evaluated inside
whole-stage code generation; no Python runs per row.

The helpers add columns step by step (``with_*``) rather than nesting
expressions: Spark keeps a projection of an expensive expression separate
when it is referenced several times, so each payload is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exactly one JSON number (RFC 8259 grammar), with nothing around it.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Strings that count as numbers although JSON has no literal for them.
NON_FINITE_WORDS = ["NaN", "Infinity", "-Infinity"]


def with_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: VARIANT of ``text`` when it is one complete JSON object,
    else null.

    ``try_parse_json`` stops after the first value and would accept text behind
    it. The text is therefore parsed as the only element of an array, and text
    with a bracket, which could close that array, also as a field's value."""
    t = F.col(text)
    listed = out + "_list"
    df = df.withColumn(listed, F.when(t.rlike(r"^\s*\{"), F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))))
    alone = F.variant_get(F.col(listed), "$[1]", "variant").isNull()
    closed = F.when(t.contains("]"), F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()).otherwise(True)
    return df.withColumn(out, F.when(alone & closed, F.variant_get(F.col(listed), "$[0]", "variant"))).drop(listed)


def with_value(df: DataFrame, variant: str, path: str, out: str) -> DataFrame:
    """Add ``out`` (VARIANT at ``path``), ``out_kind`` and ``out_text``.

    kind is one of missing, null, object, string, number, other; text is a
    string's content or a number's digits.
    """
    df = df.withColumn(out, F.variant_get(F.col(variant), path, "variant"))
    v = F.col(out)
    df = df.withColumn(out + "_schema", F.schema_of_variant(v))
    schema = F.col(out + "_schema")
    kind = (
        F.when(v.isNull(), F.lit("missing"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(schema.startswith("OBJECT<"), F.lit("object"))
        .when(schema == "STRING", F.lit("string"))
        .when(
            schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | schema.startswith("DECIMAL"),
            F.lit("number"),
        )
        .otherwise(F.lit("other"))
    )
    text = F.when(
        kind.isin("string", "number"), F.variant_get(v, "$", "string")
    )
    return df.withColumn(out + "_kind", kind).withColumn(out + "_text", text).drop(
        out + "_schema"
    )


def numeric_text(kind: Column, text: Column) -> Column:
    """Digits of a value that is a JSON number or a string holding exactly one.

    Null for anything else. The strings NaN, Infinity and -Infinity are taken
    as numbers, so callers can reject them as not finite.
    """
    return F.when(kind == "number", text).when(
        (kind == "string") & (text.rlike(JSON_NUMBER_PATTERN) | text.isin(*NON_FINITE_WORDS)),
        text,
    )


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def with_number(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` (double) and ``out_status``: ok, absent (missing or null),
    bad (not a number) or not_finite, for the value columns ``value_*``."""
    df = df.withColumn(out + "_digits", numeric_text(F.col(value + "_kind"), F.col(value + "_text")))
    df = df.withColumn(out, F.col(out + "_digits").cast("double"))
    status = (
        F.when(F.col(value + "_kind").isin("missing", "null"), F.lit("absent"))
        .when(F.col(out + "_digits").isNull(), F.lit("bad"))
        .when(~is_finite(F.col(out)), F.lit("not_finite"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn(out + "_status", status).drop(out + "_digits")


def settle(df: DataFrame, computed: dict[str, Column], keep: list[str]) -> DataFrame:
    """Select ``keep`` plus the ``computed`` columns behind a generator.

    A later filter on a computed column (``reason IS NULL``) would otherwise be
    pushed below the projection with every intermediate column inlined, which
    parses the payload many times per row. Filters are not pushed through a
    generator, so the classification is evaluated once per row.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in computed.items()]))
    return df.select(*keep, F.inline(packed))
