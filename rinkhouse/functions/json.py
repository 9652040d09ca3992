"""Column expressions for JSON documents, built from Spark's variant functions.

Everything here stays inside the JVM and whole-stage code generation; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A body is wrapped as ``[body,0]``.  Spark's parser stops after the first
# complete value and ignores what follows, so a well-formed body yields a
# two-element array ending in the integer sentinel, while trailing text
# either fails the parse or changes the array.  Only trailing text that
# itself spells ``,0]`` (or ``,-0]``) could imitate the sentinel; such bodies
# are parsed a second time with a different sentinel.
_SENTINEL_SPOOF = r",[ \t\r\n]*-?0[ \t\r\n]*\]"


def _strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^﻿", "")


def _wrapped_ok(wrapped: Column, sentinel: int) -> Column:
    last = F.try_variant_get(wrapped, "$[1]", "variant")
    return (
        wrapped.isNotNull()
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & (F.schema_of_variant(last) == "BIGINT")
        & (F.try_variant_get(wrapped, "$[1]", "bigint") == sentinel)
    )


def with_strict_parse(df, body: str, ok: str = "well_formed", doc: str = "doc"):
    """Parse the text column ``body`` as exactly one strict JSON value.

    Adds ``ok`` (boolean) and ``doc`` (the decoded variant, null unless ok).
    Surrounding white space and one leading U+FEFF are allowed; NaN,
    Infinity, trailing text, truncation and empty or null bodies are
    malformed.  A repeated key keeps its last value (see
    ``rinkhouse.session.configure``).  The literal ``null`` is well formed
    and gives a variant null.

    Every intermediate is its own projected column: Catalyst keeps a costly
    expression that is referenced several times in its own projection
    instead of inlining (and re-evaluating) it at each use.
    """
    text = _strip_bom(F.col(body))
    staged = df.withColumn("_sp_text", text).withColumn(
        "_sp_first", F.try_parse_json(F.concat(F.lit("["), F.col("_sp_text"), F.lit(",0]")))
    )
    staged = staged.withColumn("_sp_ok1", _wrapped_ok(F.col("_sp_first"), 0)).withColumn(
        "_sp_spoof", F.col("_sp_text").rlike(_SENTINEL_SPOOF)
    )
    second = F.try_parse_json(F.concat(F.lit("["), F.col("_sp_text"), F.lit(",1]")))
    verdict = (
        F.when(F.col(body).isNull(), F.lit(False))
        .when(F.col("_sp_ok1") & F.col("_sp_spoof"), _wrapped_ok(second, 1))
        .otherwise(F.coalesce(F.col("_sp_ok1"), F.lit(False)))
    )
    staged = staged.withColumn(ok, verdict)
    staged = staged.withColumn(doc, F.when(F.col(ok), F.try_variant_get(F.col("_sp_first"), "$[0]", "variant")))
    return staged.drop("_sp_text", "_sp_first", "_sp_ok1", "_sp_spoof")


def parse_stored(text: Column) -> Column:
    """Parse stored payload text, which the landing step has already validated."""
    return F.try_parse_json(_strip_bom(text))


def root_type_of_text(text: Column) -> Column:
    """JSON type of a well-formed document's root, read from its first character."""
    head = F.substring(F.ltrim(_strip_bom(text), F.lit(" \t\r\n")), 1, 1)
    return (
        F.when(head == "{", "object")
        .when(head == "[", "array")
        .when(head == '"', "string")
        .when(head.isin("t", "f"), "boolean")
        .when(head == "n", "null")
        .when(head != "", "number")
    )


def count_under(doc: Column, key: str, root_is_object: Column) -> Column:
    """Records a document carries under ``key``, as the loader logs them.

    Missing key: 0.  Array: its length.  Object: its key count.  String: its
    length in code points.  Null, number, boolean or a non-object root: null
    (uncountable).
    """
    path = f"$['{key}']"
    value = F.try_variant_get(doc, path, "variant")
    as_array = F.try_variant_get(doc, path, "array<variant>")
    as_object = F.try_variant_get(doc, path, "map<string,variant>")
    is_string = F.schema_of_variant(value) == "STRING"
    return (
        F.when(~F.coalesce(root_is_object, F.lit(False)), F.lit(None).cast("int"))
        .when(value.isNull(), F.lit(0))
        .when(as_array.isNotNull(), F.size(as_array))
        .when(as_object.isNotNull(), F.size(as_object))
        .when(is_string, F.char_length(F.try_variant_get(value, "$", "string")))
        .cast("int")
    )


def int_field(value: Column, sql_type: str = "int") -> Column:
    """A JSON integer that fits ``sql_type``; anything else gives null."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", sql_type)
    )


def string_field(value: Column) -> Column:
    """A JSON string, kept exactly; anything else gives null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def present_non_integer(value: Column, sql_type: str = "int") -> Column:
    """True when a key is present with a non-null value that is not an integer of ``sql_type``."""
    return (
        value.isNotNull()
        & ~F.is_variant_null(value)
        & int_field(value, sql_type).isNull()
    )


def to_text(doc: Column) -> Column:
    """Serialize a variant document back to JSON text (nulls inside objects are kept)."""
    return F.to_json(doc)


# Half a surrogate pair, an exponent, or more digits than a double holds.
_INEXACT = r"\\u[dD][89a-fA-F]|[0-9][eE]|[0-9.]{16}"


def inexact_text(text: Column) -> Column:
    """The text of a well-formed document if a variant may not hold its every value exactly, else null."""
    return F.when(text.rlike(_INEXACT), _strip_bom(text))


def exact_text(text: Column, doc: Column) -> Column:
    """A document as JSON text, every string and number with its exact value."""
    return F.coalesce(inexact_text(text), to_text(doc))
