"""Every change of a game's score or status, kept right while updates stream in late, repeated and in any order.

A game's state is its history by payload id.  New records take their place in it, and
the rows that come out differently are written again; a row that is no change any more
is written as removed.  So the latest rows don't depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rinkhouse.session import new_location
from rinkhouse.streaming.common import StreamPaths, latest_rows, run_to_completion, start, stream_table, upsert_sink
from rinkhouse.tables import GAME_RECORDS

_HISTORY = "payload_ids array<long>, home array<int>, away array<int>, statuses array<string>"
_CHANGE = "game_id long, payload_id long, status string, home_score int, away_score int, home_change int, away_change int"
COLUMNS = [c.split()[0] for c in _CHANGE.split(", ")]

#: Home score, away score and status of a record.
Score = tuple[int | None, int | None, str | None]


def _order(score: Score) -> tuple:
    """Nulls before values."""
    return tuple((x is not None, x) if x is not None else (False,) for x in score)


def score_changes(history: dict[int, Score]) -> dict[int, tuple]:
    """Changes by payload id: status, scores and their difference from the record before."""
    out, last = {}, None
    for payload_id in sorted(history):
        home, away, status = score = history[payload_id]
        if score != last:
            before = last or (None, None, None)
            out[payload_id] = (status, home, away, (home or 0) - (before[0] or 0), (away or 0) - (before[1] or 0))
        last = score
    return out


def _scores(home: Iterable, away: Iterable, statuses: Iterable) -> Iterator[Score]:
    """Scores from columns in which pandas may have put NaN for null and floats for integers."""
    for h, a, status in zip(home, away, statuses, strict=True):
        yield None if pd.isna(h) else int(h), None if pd.isna(a) else int(a), None if pd.isna(status) else status


def _follow(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    history: dict[int, Score] = {}
    if state.exists:
        ids, *scores = state.get
        history = dict(zip(map(int, ids), _scores(*scores), strict=True))
    before = score_changes(history)
    for batch in batches:
        scores = _scores(batch["home_score"], batch["away_score"], batch["status"])
        for payload_id, score in zip(batch["payload_id"].tolist(), scores, strict=True):
            history[payload_id] = min(history.get(payload_id, score), score, key=_order)
    after = score_changes(history)
    state.update(([*history], *([s[i] for s in history.values()] for i in range(3))))
    rows = [(key[0], i, *row, False) for i, row in after.items() if before.get(i) != row]
    rows += [(key[0], i, *before[i], True) for i in before.keys() - after.keys()]
    whole = dict.fromkeys(("home_score", "away_score", "home_change", "away_change"), "Int32")
    yield pd.DataFrame(rows, columns=[*COLUMNS, "removed"]).astype(whole)


def stream_score_changes(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """One row for each record of a game that is its first or differs in score or status from the one before.

    Of different records with one payload id the smallest counts; those without a game are left out.
    """
    records = stream_table(spark, source, "game_records", GAME_RECORDS, max_files).filter(F.col("game_id").isNotNull())
    status = F.lower(F.trim("status")).alias("status")
    changes = records.select("game_id", "payload_id", "home_score", "away_score", status).groupBy("game_id").applyInPandasWithState(
        _follow, f"{_CHANGE}, removed boolean", _HISTORY, "update", GroupStateTimeout.NoTimeout
    )
    run_to_completion(start(changes, paths, upsert_sink(paths.output, ["game_id", "payload_id"])))
    latest = latest_rows(spark, paths.output, ["game_id", "payload_id"], [*COLUMNS, "removed"], changes.schema)
    return latest.filter("NOT removed").select(*COLUMNS)


def stream_score_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_score_changes(spark, source_dir, StreamPaths(new_location(spark, "stream_score_changes")))
