"""Jobs over stored raw payloads: recency, serialization, shredding and content audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions.json import root_type_of_text, to_text
from rinkhouse.functions.text import endpoint_family
from rinkhouse.operators import payloads as P
from rinkhouse.operators.ids import assign_ids
from rinkhouse.operators.sequence import with_previous
from rinkhouse.session import configure
from rinkhouse.sources.files import FeedTables


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return FeedTables(spark, source_dir).raw_payloads


def latest_payload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payload with the highest id: the project's one read query."""
    return P.latest_payload(_raw(spark, source_dir))


def latest_payload_per_endpoint_job(spark: SparkSession, source_dir: str, n: int = 1) -> DataFrame:
    return P.latest_per(_raw(spark, source_dir), "endpoint", n)


def serialize_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.serialize_payloads(P.with_doc(_raw(spark, source_dir)))


def count_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.count_records(_raw(spark, source_dir))


def assign_ids_job(spark: SparkSession, source_dir: str, start: int = 1) -> DataFrame:
    """Serial ids over (fetched_at, id), independent of partitioning."""
    raw = _raw(spark, source_dir).select("id", "fetched_at")
    return assign_ids(raw, ["fetched_at", "id"], "new_id", start=start)


def apply_defaults_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings elements of every payload with omitted counts defaulted to 0."""
    records = P.standings_records(P.with_doc(_raw(spark, source_dir)))
    return records.select("id", "position", "season", "team_id", "snapshot_date", "wins", "losses", "ot_losses", "points")


ROSTER_FIELDS = {
    "player_id": ("player_id", "bigint"),
    "name": ("name", "string"),
    "position": ("position", "string"),
    "sweater": ("sweater", "int"),
}


def shred_roster_players(raw: DataFrame, array_path: str = "roster", fields=None) -> DataFrame:
    """Player entries of roster payloads as typed records, with caller-supplied paths."""
    return P.shred(
        P.with_doc(raw),
        array_path,
        fields or ROSTER_FIELDS,
        keep=["id"],
        root_fields={"team_abbrev": ("team", "string")},
    )


def shred_roster_players_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shred_roster_players(_raw(spark, source_dir))


def content_hash(raw: DataFrame) -> DataFrame:
    """Add ``content``: a SHA-256 of the payload's canonical JSON form.

    The canonical form orders object keys and normalises white space and
    number spelling, so payloads equal as JSON values share a hash.
    """
    return P.with_doc(raw).withColumn("content", F.sha2(to_text(F.col("doc")), 256)).drop("doc")


def duplicate_payload_content(raw: DataFrame) -> DataFrame:
    """Groups of payloads of one endpoint that are equal as JSON values."""
    hashed = content_hash(raw)
    groups = hashed.groupBy("endpoint", "content").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("copies"),
        F.min_by(F.octet_length("payload"), "id").cast("long").alias("payload_bytes"),
    )
    return groups.filter(F.col("copies") >= 2).select("endpoint", "first_id", "last_id", "copies", "payload_bytes")


def payload_change_points(raw: DataFrame) -> DataFrame:
    """Payloads that are their endpoint's first or differ from the endpoint's previous payload."""
    hashed = content_hash(raw).select("id", "endpoint", "fetched_at", "content")
    prev = with_previous(hashed, "endpoint", "id", ["content"])
    return prev.filter(
        F.col("previous_id").isNull() | (F.col("previous_content") != F.col("content"))
    ).select("id", "endpoint", "previous_id", "fetched_at")


def payload_top_keys(raw: DataFrame) -> DataFrame:
    """Shape of payloads per endpoint family: root type and sorted root keys."""
    root = root_type_of_text(F.col("payload"))
    keys = F.when(root == "object", F.array_sort(F.array_distinct(F.json_object_keys("payload"))))
    shaped = raw.select(
        endpoint_family(F.col("endpoint")).alias("family"), root.alias("root_type"), keys.alias("top_keys"), "fetched_at"
    )
    return shaped.groupBy("family", "root_type", "top_keys").agg(
        F.count("*").alias("payloads"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def approx_distinct_payloads(raw: DataFrame) -> DataFrame:
    """Estimated distinct payload texts (byte for byte) per endpoint family."""
    return raw.groupBy(endpoint_family(F.col("endpoint")).alias("family")).agg(
        F.count("*").alias("payloads"),
        F.approx_count_distinct("payload", 0.01).alias("distinct_payloads"),
    )


def duplicate_payload_content_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_payload_content(_raw(spark, source_dir))


def payload_change_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_change_points(_raw(spark, source_dir))


def payload_top_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_top_keys(_raw(spark, source_dir))


def approx_distinct_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_payloads(_raw(spark, source_dir))
