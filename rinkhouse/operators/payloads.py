"""Operators on stored payloads: recency, serialization, counting and shredding.

Stored payloads are read either as JSON text (``payload`` string) or as a
variant column (``doc``).  ``with_doc`` parses text once so that every later
step works on the variant.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkhouse.functions.json import (
    count_under,
    exact_text,
    int_field,
    parse_stored,
    present_non_integer,
    root_type_of_text,
    string_field,
)

_SIMPLE_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def json_path(key: str) -> str:
    """A variant path for a caller-supplied field: ``$...`` as given, else one exact key."""
    if key.startswith("$"):
        return key
    if _SIMPLE_KEY.match(key):
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def with_doc(raw: DataFrame, text: str = "payload") -> DataFrame:
    """Add the parsed ``doc`` variant for stored payload text."""
    return raw.withColumn("doc", parse_stored(F.col(text)))


def latest_payload(raw: DataFrame, n: int = 1, payload: Column | None = None) -> DataFrame:
    """The payloads of the ``n`` highest ids; recency is the id, never fetched_at.

    The ids are found first.  As constants they reach the scan, which then reads only the
    parts of the table that hold them.
    """
    value = payload if payload is not None else F.col("payload")
    newest = [r.id for r in raw.select("id").orderBy(F.desc("id")).limit(n).collect()]
    return raw.filter(F.col("id").isin(newest)).select("id", value.alias("payload")).orderBy(F.desc("id")).limit(n).select("payload")


def latest_per(raw: DataFrame, per: str = "endpoint", n: int = 1, payload: Column | None = None) -> DataFrame:
    """The ``n`` highest ids of every ``per`` value, ranked 1 for the highest.

    The rank filter becomes a group limit applied before the shuffle, so even
    a very frequent endpoint sends only ``n`` rows per task.
    """
    value = payload if payload is not None else F.col("payload")
    w = Window.partitionBy(per).orderBy(F.desc("id"))
    ranked = raw.select(per, "id", "fetched_at", value.alias("payload")).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.filter(F.col("rank") <= n).select(per, "rank", "id", "fetched_at", "payload")


def serialize_payloads(raw_with_doc: DataFrame) -> DataFrame:
    """Every stored document as JSON text (nulls inside objects kept, values exact)."""
    return raw_with_doc.select("id", exact_text(F.col("payload"), F.col("doc")).alias("json_text"))


def count_records(raw: DataFrame, key: str = "standings", keep: Sequence[str] = ("id",)) -> DataFrame:
    """Records each stored payload carries under ``key``, and whether it is countable, beside the columns to ``keep``."""
    root_object = root_type_of_text(F.col("payload")) == "object"
    counted = with_doc(raw).withColumn("records", count_under(F.col("doc"), key, root_object))
    return counted.select(
        *keep, "records", F.col("records").isNotNull().alias("countable")
    )


def explode_objects(docs: DataFrame, array_path: str, keep: list[str]) -> DataFrame:
    """One row per JSON-object element of the array at ``array_path`` (0-based ``pos``)."""
    arr = F.try_variant_get(F.col("doc"), json_path(array_path), "array<variant>")
    exploded = docs.select(*keep, "doc", F.posexplode(arr).alias("pos", "elem"))
    return exploded.filter(F.schema_of_variant(F.col("elem")).startswith("OBJECT"))


def field(elem: Column, key: str) -> Column:
    """The value at a key of an element, as a variant; null when missing."""
    return F.try_variant_get(elem, json_path(key), "variant")


def typed(value: Column, sql_type: str) -> Column:
    """A JSON value read strictly as ``sql_type``: integers for integral types, strings for string."""
    if sql_type in ("int", "bigint", "smallint", "tinyint"):
        return int_field(value, sql_type)
    if sql_type == "string":
        return string_field(value)
    if sql_type == "boolean":
        return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    return F.try_variant_get(value, "$", sql_type)


def shred(
    raw_with_doc: DataFrame,
    array_path: str,
    fields: Mapping[str, tuple[str, str]],
    keep: list[str] | None = None,
    root_fields: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Extract typed records from payload arrays with caller-supplied JSON paths.

    ``fields`` maps an output column to ``(path inside the element, sql type)``;
    ``root_fields`` does the same for values read from the document root.  A
    value of the wrong JSON type, a JSON null and a missing key all give null.
    """
    keep = keep or ["id"]
    rows = explode_objects(raw_with_doc, array_path, keep)
    cols = [*keep, F.col("pos").cast("int").alias("position_in_array")]
    for name, (path, sql_type) in (root_fields or {}).items():
        cols.append(typed(F.try_variant_get(F.col("doc"), json_path(path), "variant"), sql_type).alias(name))
    for name, (path, sql_type) in fields.items():
        cols.append(typed(field(F.col("elem"), path), sql_type).alias(name))
    return rows.select(*cols)


STANDING_COUNTS = ("wins", "losses", "ot_losses", "points")


def standings_records(raw_with_doc: DataFrame, array_path: str = "standings") -> DataFrame:
    """Standings elements with the declared defaults applied to omitted fields.

    wins, losses, ot_losses and points: a missing key gives the default 0, a
    JSON null stays null, an integer within int range gives its value, and
    anything else gives null with ``bad_<name>`` set.  season and team_id
    have no default.  snapshot_date is the calendar date of fetched_at.
    """
    rows = explode_objects(raw_with_doc, array_path, ["id", "endpoint", "fetched_at"])
    elem = F.col("elem")
    cols = [
        "id",
        "endpoint",
        F.col("pos").cast("int").alias("position"),
        int_field(field(elem, "season"), "int").alias("season"),
        int_field(field(elem, "team_id"), "bigint").alias("team_id"),
        F.to_date("fetched_at").alias("snapshot_date"),
    ]
    for name in STANDING_COUNTS:
        value = field(elem, name)
        cols.append(F.when(value.isNull(), F.lit(0)).otherwise(int_field(value, "int")).alias(name))
    flags = [present_non_integer(field(elem, name), "int") for name in STANDING_COUNTS]
    bad = flags[0]
    for f in flags[1:]:
        bad = bad | f
    cols.append(bad.alias("bad_value"))
    return rows.select(*cols)
