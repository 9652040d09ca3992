"""Schema-checked reads refuse files whose columns or types differ from the declaration."""

from __future__ import annotations

import pytest

from rinkhouse.sources.files import SchemaMismatch, read_declared
from rinkhouse.tables import API_RESPONSES


def test_declared_schema_is_enforced(spark, sf001, tmp_path):
    good = read_declared(spark, f"{sf001}/api_responses.parquet", API_RESPONSES)
    assert good.schema.names == API_RESPONSES.names
    mixed = tmp_path / "responses"
    good.limit(10).write.parquet(str(mixed / "part=a"))
    good.limit(10).selectExpr("request_id", "CAST(attempt AS BIGINT) AS attempt", "endpoint", "fetched_at",
                              "http_status", "body", "error").write.parquet(str(mixed / "part=b"))
    with pytest.raises(Exception):
        read_declared(spark, str(mixed), API_RESPONSES).collect()
    renamed = tmp_path / "renamed"
    good.limit(5).withColumnRenamed("body", "text").write.parquet(str(renamed))
    with pytest.raises(SchemaMismatch):
        read_declared(spark, str(renamed), API_RESPONSES)
