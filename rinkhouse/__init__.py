"""rinkhouse: a Spark library for hockey league feed data.

It lands fetched JSON responses as raw payloads with an append-only run
ledger, enforces a relational table contract on DataFrames, and builds the
analytics tables (teams, players, games, seasons, per-game statistics and
dated standings) in batch or incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
