"""Operators on fetch responses: de-duplication, the HTTP check, JSON parsing and counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.functions.json import count_under, root_type_of_text, with_strict_parse

RESPONSE_KEY = ["request_id", "attempt"]
RECORDS_KEY = "standings"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per fetch attempt: rows equal in (request_id, attempt) are copies."""
    return responses.dropDuplicates(RESPONSE_KEY)


def http_ok(status):
    """False for a transport failure (null status) or a 400-599 status."""
    return F.coalesce(~status.between(400, 599), F.lit(False))


def split_http_errors(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into (ok, failed) at the HTTP level; the body plays no part."""
    flagged = responses.withColumn("http_ok", http_ok(F.col("http_status")))
    return flagged.filter("http_ok"), flagged.filter("NOT http_ok")


def with_http_flag(responses: DataFrame) -> DataFrame:
    return responses.withColumn("http_ok", http_ok(F.col("http_status")))


def with_parsed(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``well_formed`` and the decoded ``doc`` (variant) for each body."""
    return with_strict_parse(responses, body)


def parse_payloads(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode HTTP-successful bodies; returns (parsed, malformed)."""
    ok, _ = split_http_errors(responses)
    parsed = with_parsed(ok)
    return parsed.filter("well_formed"), parsed.filter("NOT well_formed")


def classify(responses: DataFrame, key: str = RECORDS_KEY) -> DataFrame:
    """Decide every response's outcome as the loader does.

    Adds ``http_ok``, ``well_formed``, ``doc``, ``records`` and ``failure``
    (``http_error``, ``malformed``, ``uncountable`` or null, decided in that
    order).  Parsing and counting run only for HTTP-successful rows.
    """
    flagged = with_http_flag(responses).withColumn("_ok_body", F.when(F.col("http_ok"), F.col("body")))
    root_is_object = root_type_of_text(F.col("body")) == "object"
    out = (
        with_strict_parse(flagged, "_ok_body")
        .drop("_ok_body")
        .withColumn("well_formed", F.col("http_ok") & F.col("well_formed"))
        .withColumn(
            "records",
            F.when(F.col("well_formed"), count_under(F.col("doc"), key, root_is_object)),
        )
    )
    return out.withColumn(
        "failure",
        F.when(~F.col("http_ok"), "http_error")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("records").isNull(), "uncountable"),
    )


def outcomes(responses: DataFrame) -> DataFrame:
    """Each response once with its outcome.

    Bodies are checked where they are read; only the outcomes are compared to remove copies.
    Responses that carry their outcome already are not checked again.
    """
    checked = responses if "failure" in responses.columns else classify(responses)
    return distinct_responses(checked.drop("doc", "body"))


def error_text(failure, status, error):
    """A readable cause for a failed response."""
    return (
        F.when(
            failure == "http_error",
            F.when(
                status.isNotNull(), F.concat(F.lit("HTTP error status "), status.cast("string"))
            ).otherwise(F.concat(F.lit("transport error: "), F.coalesce(error, F.lit("no response")))),
        )
        .when(failure == "malformed", F.lit("malformed JSON body"))
        .when(failure == "uncountable", F.lit("records under 'standings' cannot be counted"))
    )
