"""Brute-force Python versions of the JSON-dependent queries, row by row.

They use Python's own JSON decoder, made strict (no NaN or Infinity), as an
independent check of the Spark column expressions.
"""

from __future__ import annotations

import json
from datetime import datetime

import pandas as pd

_MALFORMED = object()


def _reject_constant(name):
    raise ValueError(name)


def strict_loads(body):
    """Decoded value, or _MALFORMED."""
    if body is None:
        return _MALFORMED
    text = body[1:] if body.startswith("﻿") else body
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return _MALFORMED


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def int_in(v, bits=32):
    if is_int(v) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def count_of(doc):
    """(records, countable) for a decoded document."""
    if not isinstance(doc, dict):
        return None, False
    if "standings" not in doc:
        return 0, True
    v = doc["standings"]
    if isinstance(v, (list, dict, str)):
        return len(v), True
    return None, False


def read(folder, name) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def distinct_responses(folder) -> pd.DataFrame:
    df = read(folder, "api_responses")
    return df.drop_duplicates(subset=["request_id", "attempt"]).reset_index(drop=True)


def classify(folder):
    """Per response: (request_id, attempt) -> (failure, records, doc)."""
    out = {}
    for r in distinct_responses(folder).itertuples(index=False):
        status = r.http_status
        if pd.isna(status) or 400 <= int(status) <= 599:
            out[(r.request_id, r.attempt)] = ("http_error", None, _MALFORMED)
            continue
        doc = strict_loads(r.body)
        if doc is _MALFORMED:
            out[(r.request_id, r.attempt)] = ("malformed", None, _MALFORMED)
            continue
        n, ok = count_of(doc)
        out[(r.request_id, r.attempt)] = (None if ok else "uncountable", n, doc)
    return out


def landing_order(folder, now: datetime):
    df = distinct_responses(folder)
    df["order_at"] = df["fetched_at"].fillna(pd.Timestamp(now))
    return df.sort_values(["order_at", "request_id", "attempt"]).reset_index(drop=True)


def standings_elements(folder, dated_only=False):
    """Standings elements as apply_defaults reads them, with a flag for non-integer counts."""
    rows = []
    raw = read(folder, "raw_payloads")
    for r in raw.itertuples(index=False):
        snapshot = r.fetched_at.date()
        if dated_only:
            import re

            m = re.fullmatch(r"/standings/([0-9]{4}-[0-9]{2}-[0-9]{2})", r.endpoint)
            if not m:
                continue
            try:
                snapshot = datetime.strptime(m.group(1), "%Y-%m-%d").date()
            except ValueError:
                continue
        doc = strict_loads(r.payload)
        if not isinstance(doc, dict) or not isinstance(doc.get("standings"), list):
            continue
        for pos, e in enumerate(doc["standings"]):
            if not isinstance(e, dict):
                continue
            row = {
                "id": r.id,
                "position": pos,
                "season": int_in(e.get("season")),
                "team_id": int_in(e.get("team_id"), 64),
                "snapshot_date": snapshot,
                "bad": False,
            }
            for k in ("wins", "losses", "ot_losses", "points"):
                if k not in e:
                    row[k] = 0
                elif e[k] is None:
                    row[k] = None
                else:
                    row[k] = int_in(e[k])
                    if row[k] is None:
                        row["bad"] = True
            rows.append(row)
    return rows


def latest_standings(rows, team_ids):
    best = {}
    for r in rows:
        key = (r["season"], r["team_id"], r["snapshot_date"])
        if key not in best or (r["id"], r["position"]) > (best[key]["id"], best[key]["position"]):
            best[key] = r
    out = []
    for key, r in best.items():
        if r["bad"] or (r["team_id"] is not None and r["team_id"] not in team_ids):
            continue
        out.append((*key, r["wins"], r["losses"], r["ot_losses"], r["points"]))
    return out


def canonical(doc) -> str:
    return json.dumps(doc, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
