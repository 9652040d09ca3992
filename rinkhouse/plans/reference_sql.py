"""Reference SQL for the queries, written for DuckDB over the feed tables.

Each constant states in plain SQL what one query returns, with the feed
tables registered as views under their own names.  The test suite runs the
Spark query and the reference SQL on the same files and compares the rows.
Only deterministic outputs have a reference.  Stored payloads are read with
DuckDB's JSON functions; the strict decoding of raw response bodies is
checked against Python's own decoder in the tests instead.
"""

from __future__ import annotations

# Shared building blocks -----------------------------------------------------------

STRICT_DATE = (
    "CASE WHEN regexp_matches(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
    "THEN CAST(try_strptime(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END"
)


def strict_date(x: str) -> str:
    return STRICT_DATE.format(x=x)


TEAMS_CTE = """
teams_latest AS (
  SELECT * FROM team_records WHERE team_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY payload_id DESC, name DESC NULLS LAST,
    abbreviation DESC NULLS LAST, city DESC NULLS LAST, conference DESC NULLS LAST,
    division DESC NULLS LAST, active DESC NULLS LAST) = 1
),
teams AS (
  SELECT team_id, name, abbreviation, city, conference, division, active
  FROM teams_latest WHERE name IS NOT NULL
)"""

PLAYERS_CTE = f"""
players_latest AS (
  SELECT * FROM player_records WHERE player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY payload_id DESC, full_name DESC NULLS LAST,
    position DESC NULLS LAST, team_id DESC NULLS LAST, birth_date DESC NULLS LAST,
    nationality DESC NULLS LAST, active DESC NULLS LAST) = 1
),
players AS (
  SELECT player_id, full_name, position, team_id, {strict_date('birth_date')} AS birth_date, nationality, active
  FROM players_latest p
  WHERE full_name IS NOT NULL
    AND (birth_date IS NULL OR {strict_date('birth_date')} IS NOT NULL)
    AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams))
)"""

GAMES_CTE = f"""
games_latest AS (
  SELECT * FROM game_records WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY payload_id DESC, season DESC NULLS LAST,
    game_date DESC NULLS LAST, home_team_id DESC NULLS LAST, away_team_id DESC NULLS LAST,
    home_score DESC NULLS LAST, away_score DESC NULLS LAST, status DESC NULLS LAST, venue DESC NULLS LAST) = 1
),
games AS (
  SELECT game_id, season, {strict_date('game_date')} AS game_date, home_team_id, away_team_id,
         home_score, away_score, status, venue
  FROM games_latest
  WHERE (game_date IS NULL OR {strict_date('game_date')} IS NOT NULL)
    AND (home_team_id IS NULL OR home_team_id IN (SELECT team_id FROM teams))
    AND (away_team_id IS NULL OR away_team_id IN (SELECT team_id FROM teams))
)"""

LINES_CTE = """
lines AS (SELECT DISTINCT * FROM stat_lines)"""

PLAYER_STATS_CTE = """
pgs_candidates AS (
  SELECT game_id, player_id, min(team_id) AS team_id, max(team_id) AS other_team,
         CAST(sum(goals) AS BIGINT) goals, CAST(sum(assists) AS BIGINT) assists, CAST(sum(shots) AS BIGINT) shots,
         CAST(sum(plus_minus) AS BIGINT) plus_minus, CAST(sum(penalty_minutes) AS BIGINT) penalty_minutes,
         CAST(sum(time_on_ice_seconds) AS BIGINT) time_on_ice_seconds
  FROM lines WHERE player_id IS NOT NULL GROUP BY game_id, player_id
),
player_game_stats AS (
  SELECT CAST(row_number() OVER (ORDER BY game_id, player_id) AS BIGINT) AS id, game_id, player_id, team_id,
         goals, assists, shots, plus_minus, penalty_minutes, time_on_ice_seconds
  FROM pgs_candidates
  WHERE team_id IS NOT DISTINCT FROM other_team
    AND game_id IN (SELECT game_id FROM games)
    AND player_id IN (SELECT player_id FROM players)
    AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams))
)"""

TEAM_STATS_CTE = """
tgs_candidates AS (
  SELECT game_id, team_id, CAST(sum(goals) AS BIGINT) goals, CAST(sum(shots) AS BIGINT) shots,
         CAST(sum(hits) AS BIGINT) hits, CAST(sum(power_play_goals) AS BIGINT) power_play_goals,
         bool_and(penalty_kill_success) AS penalty_kill_success
  FROM lines GROUP BY game_id, team_id
),
team_game_stats AS (
  SELECT CAST(row_number() OVER (ORDER BY game_id, team_id) AS BIGINT) AS id, game_id, team_id,
         goals, shots, hits, power_play_goals, penalty_kill_success
  FROM tgs_candidates
  WHERE game_id IN (SELECT game_id FROM games)
    AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams))
)"""

FINALS_CTE = """
finals AS (
  SELECT * FROM games
  WHERE lower(trim(status)) = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
),
results AS (
  SELECT game_id, season, game_date, 'home' AS side, home_team_id AS team_id, away_team_id AS opponent_id,
         home_score AS goals_for, away_score AS goals_against
  FROM finals
  UNION ALL
  SELECT game_id, season, game_date, 'away', away_team_id, home_team_id, away_score, home_score
  FROM finals
)"""

LEDGER_CTE = """
ev AS (SELECT DISTINCT * FROM run_events),
opened AS (
  SELECT run_id, event_at, dag_id, source, endpoint FROM ev WHERE event = 'open'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at, dag_id NULLS FIRST,
    source NULLS FIRST, endpoint NULLS FIRST) = 1
),
closing AS (
  SELECT run_id, event_at, status,
         CASE WHEN event = 'close' THEN records_fetched ELSE 0 END AS rf,
         CASE WHEN event = 'fail' THEN error_message END AS msg
  FROM ev WHERE event IN ('close', 'fail')
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at DESC, (event = 'fail') DESC,
    CASE WHEN event = 'close' THEN records_fetched END DESC NULLS LAST, status DESC NULLS LAST,
    CASE WHEN event = 'fail' THEN error_message END DESC NULLS LAST) = 1
),
run_state AS (
  SELECT r.run_id, o.dag_id, o.source, o.endpoint, o.event_at AS started_at, c.event_at AS finished_at,
         coalesce(c.status, 'running') AS status,
         CAST(CASE WHEN c.run_id IS NULL THEN 0 ELSE c.rf END AS INTEGER) AS records_fetched,
         c.msg AS error_message
  FROM (SELECT DISTINCT run_id FROM ev) r
  LEFT JOIN opened o ON o.run_id = r.run_id
  LEFT JOIN closing c ON c.run_id = r.run_id
)"""


def _int_or_null(x: str) -> str:
    """A JSON integer within int range, else null."""
    return (
        f"CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string({x}, '$') AS BIGINT) "
        f"BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string({x}, '$') AS INTEGER) END"
    )


def _count_field(name: str) -> str:
    v = f"json_extract(el, '$.{name}')"
    return f"CASE WHEN {v} IS NULL THEN 0 ELSE {_int_or_null(v)} END AS {name}"


def _bad_field(name: str) -> str:
    v = f"json_extract(el, '$.{name}')"
    return f"({v} IS NOT NULL AND json_type({v}) <> 'NULL' AND {_int_or_null(v)} IS NULL)"


def standings_elements_cte(dated_only: bool = False) -> str:
    """Standings elements with omitted counts defaulted to 0, and a flag for present non-integers."""
    where = ""
    date = "CAST(fetched_at AS DATE)"
    if dated_only:
        where = (
            "AND regexp_full_match(endpoint, '/standings/[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "AND try_strptime(substr(endpoint, 12), '%Y-%m-%d') IS NOT NULL "
            "AND strftime(try_strptime(substr(endpoint, 12), '%Y-%m-%d'), '%Y-%m-%d') = substr(endpoint, 12)"
        )
        date = "CAST(strptime(substr(endpoint, 12), '%Y-%m-%d') AS DATE)"
    bad = " OR ".join(_bad_field(n) for n in ("wins", "losses", "ot_losses", "points"))
    return f"""
st_docs AS (
  SELECT id, endpoint, {date} AS snapshot_date, json_extract(payload, '$.standings') AS s FROM raw_payloads
  WHERE json_type(payload) = 'OBJECT' AND json_type(json_extract(payload, '$.standings')) = 'ARRAY' {where}
),
st_idx AS (
  SELECT id, snapshot_date, s, unnest(range(CAST(json_array_length(s) AS BIGINT))) AS pos FROM st_docs
),
st_el AS (SELECT id, snapshot_date, pos, json_extract(s, '$[' || pos || ']') AS el FROM st_idx),
standing_rows AS (
  SELECT id, CAST(pos AS INTEGER) AS position,
         {_int_or_null("json_extract(el, '$.season')")} AS season,
         CASE WHEN json_type(json_extract(el, '$.team_id')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(el, '$.team_id') AS BIGINT) END AS team_id,
         snapshot_date,
         {_count_field("wins")}, {_count_field("losses")}, {_count_field("ot_losses")}, {_count_field("points")},
         ({bad}) AS bad
  FROM st_el WHERE json_type(el) = 'OBJECT'
),
standing_best AS (
  SELECT * FROM standing_rows
  QUALIFY row_number() OVER (PARTITION BY season, team_id, snapshot_date ORDER BY id DESC, position DESC) = 1
),
snapshots AS (
  SELECT season, team_id, snapshot_date, wins, losses, ot_losses, points FROM standing_best
  WHERE NOT bad AND (team_id IS NULL OR team_id IN (SELECT team_id FROM teams))
)"""


# Bodies: one leading U+FEFF dropped; DuckDB's validator also admits NaN and
# Infinity, which strict JSON does not.
_BODY = "CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END"

RESPONSES_CTE = f"""
resp AS (
  SELECT *, {_BODY} AS text FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY request_id, attempt) = 1
),
checked AS (
  SELECT *, coalesce(NOT (http_status BETWEEN 400 AND 599), false) AS http_ok,
         coalesce(json_valid(text), false)
           AND NOT regexp_matches(text, '[:\\[,]\\s*-?(NaN|Infinity)\\s*[,}}\\]]') AS valid
  FROM resp
),
classified AS (
  SELECT *, http_ok AND valid AS well_formed,
    CASE WHEN http_ok AND valid THEN
      CASE WHEN json_type(text) <> 'OBJECT' THEN NULL
           WHEN json_extract(text, '$.standings') IS NULL THEN 0
           WHEN json_type(json_extract(text, '$.standings')) = 'ARRAY' THEN json_array_length(json_extract(text, '$.standings'))
           WHEN json_type(json_extract(text, '$.standings')) = 'OBJECT' THEN len(json_keys(json_extract(text, '$.standings')))
           WHEN json_type(json_extract(text, '$.standings')) = 'VARCHAR' THEN length(json_extract_string(text, '$.standings'))
      END END AS records
  FROM checked
),
outcomes AS (
  SELECT *, CASE WHEN NOT http_ok THEN 'http_error' WHEN NOT well_formed THEN 'malformed'
                 WHEN records IS NULL THEN 'uncountable' END AS failure,
         coalesce(fetched_at, TIMESTAMP '2025-07-02 00:00:00') AS order_at
  FROM classified
),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY order_at, request_id, attempt) AS BIGINT) AS run_id,
         CASE WHEN well_formed THEN CAST(count_if(well_formed) OVER (ORDER BY order_at, request_id, attempt
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS payload_id
  FROM outcomes
)"""

_ERROR_TEXT = """CASE failure
  WHEN 'http_error' THEN CASE WHEN http_status IS NOT NULL THEN 'HTTP error status ' || CAST(http_status AS VARCHAR)
                              ELSE 'transport error: ' || coalesce(error, 'no response') END
  WHEN 'malformed' THEN 'malformed JSON body'
  WHEN 'uncountable' THEN 'records under ''standings'' cannot be counted' END"""


def _with(*ctes: str) -> str:
    return "WITH" + ",".join(ctes) + "\n"


WAREHOUSE = (TEAMS_CTE, PLAYERS_CTE, GAMES_CTE)
FACTS = (*WAREHOUSE, LINES_CTE, PLAYER_STATS_CTE, TEAM_STATS_CTE)

# Queries --------------------------------------------------------------------------

READ_RESPONSES = """
SELECT * FROM api_responses
QUALIFY row_number() OVER (PARTITION BY request_id, attempt) = 1
"""

SPLIT_HTTP_ERRORS = """
SELECT DISTINCT request_id, attempt, http_status,
       coalesce(NOT (http_status BETWEEN 400 AND 599), false) AS http_ok
FROM api_responses
"""

REQUEST_COVERAGE = """
SELECT 'unanswered' AS kind, request_id, endpoint, scheduled_at FROM fetch_requests
WHERE request_id NOT IN (SELECT request_id FROM api_responses)
UNION ALL
SELECT 'unrequested', request_id, arg_min(endpoint, attempt), CAST(NULL AS TIMESTAMP)
FROM api_responses WHERE request_id NOT IN (SELECT request_id FROM fetch_requests)
GROUP BY request_id
"""

RUN_LEDGER_STATE = _with(LEDGER_CTE) + "SELECT * FROM run_state"

RUN_OUTCOMES_DAILY = _with(LEDGER_CTE) + """
SELECT CAST(started_at AS DATE) AS run_date, split_part(endpoint, '/', 2) AS family, status,
       count(*) AS runs, CAST(sum(records_fetched) AS BIGINT) AS records
FROM run_state WHERE started_at IS NOT NULL GROUP BY ALL
"""

RUN_FAILURE_BREAKDOWN = _with(LEDGER_CTE) + """
SELECT split_part(endpoint, '/', 2) AS family, error_message, count(*) AS failed_runs,
       min(finished_at) AS first_at, max(finished_at) AS last_at
FROM run_state WHERE status = 'failed' GROUP BY ALL
"""

RUN_DURATIONS = _with(LEDGER_CTE) + """
, d AS (
  SELECT split_part(endpoint, '/', 2) AS family,
         (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS s
  FROM run_state WHERE started_at IS NOT NULL AND finished_at IS NOT NULL
)
SELECT family, count(*) AS finished_runs, min(s) AS min_seconds, avg(s) AS avg_seconds,
       quantile_disc(s, 0.5) AS median_seconds, max(s) AS max_seconds
FROM d GROUP BY family
"""

LATEST_PAYLOAD = "SELECT payload FROM raw_payloads ORDER BY id DESC LIMIT 1"

LATEST_PAYLOAD_PER_ENDPOINT = """
SELECT endpoint, CAST(row_number() OVER (PARTITION BY endpoint ORDER BY id DESC) AS INTEGER) AS rank,
       id, fetched_at, payload
FROM raw_payloads QUALIFY rank <= 1
"""

ASSIGN_IDS = """
SELECT id, fetched_at, CAST(row_number() OVER (ORDER BY fetched_at, id) AS BIGINT) AS new_id FROM raw_payloads
"""

APPROX_DISTINCT_PAYLOADS_EXACT = """
SELECT split_part(endpoint, '/', 2) AS family, count(*) AS payloads, count(DISTINCT payload) AS distinct_payloads
FROM raw_payloads GROUP BY 1
"""

CHECK_NOT_NULL = """
SELECT DISTINCT * FROM (
  SELECT 'team_records' AS table_name, payload_id, team_id AS record_id, 'team_id' AS column_name
  FROM team_records WHERE team_id IS NULL
  UNION ALL SELECT 'team_records', payload_id, team_id, 'name' FROM team_records WHERE name IS NULL
  UNION ALL SELECT 'player_records', payload_id, player_id, 'player_id' FROM player_records WHERE player_id IS NULL
  UNION ALL SELECT 'player_records', payload_id, player_id, 'full_name' FROM player_records WHERE full_name IS NULL
)
"""

CHECK_UNIQUE = """
SELECT game_id, player_id, CAST(count(DISTINCT team_id) AS INTEGER) AS teams, count(*) AS lines
FROM (SELECT DISTINCT * FROM stat_lines) WHERE game_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY game_id, player_id HAVING count(DISTINCT team_id) > 1
"""

CHECK_FOREIGN_KEYS = """
WITH t AS (SELECT DISTINCT team_id k FROM team_records WHERE team_id IS NOT NULL),
p AS (SELECT DISTINCT player_id k FROM player_records WHERE player_id IS NOT NULL),
g AS (SELECT DISTINCT game_id k FROM game_records WHERE game_id IS NOT NULL)
SELECT 'player_records' table_name, 'team_id' column_name, team_id missing_id, count(*) rows
  FROM player_records WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT k FROM t) GROUP BY 3
UNION ALL SELECT 'game_records', 'home_team_id', home_team_id, count(*)
  FROM game_records WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT k FROM t) GROUP BY 3
UNION ALL SELECT 'game_records', 'away_team_id', away_team_id, count(*)
  FROM game_records WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT k FROM t) GROUP BY 3
UNION ALL SELECT 'stat_lines', 'team_id', team_id, count(*)
  FROM stat_lines WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT k FROM t) GROUP BY 3
UNION ALL SELECT 'stat_lines', 'player_id', player_id, count(*)
  FROM stat_lines WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT k FROM p) GROUP BY 3
UNION ALL SELECT 'stat_lines', 'game_id', game_id, count(*)
  FROM stat_lines WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT k FROM g) GROUP BY 3
"""

CONFORM_TYPES = f"""
SELECT DISTINCT payload_id, player_id, birth_date, {strict_date('birth_date')} AS birth_date_value,
       (birth_date IS NULL OR {strict_date('birth_date')} IS NOT NULL) AS ok
FROM player_records
"""

BUILD_TEAMS = _with(TEAMS_CTE) + "SELECT * FROM teams"
BUILD_PLAYERS = _with(*WAREHOUSE[:2]) + "SELECT * FROM players"
BUILD_GAMES = _with(TEAMS_CTE, GAMES_CTE) + "SELECT * FROM games"
BUILD_SEASONS = _with(TEAMS_CTE, GAMES_CTE) + """
SELECT season, min(year(game_date)) AS start_year, max(year(game_date)) AS end_year
FROM games WHERE season IS NOT NULL GROUP BY season
"""
BUILD_PLAYER_GAME_STATS = _with(*FACTS) + "SELECT * FROM player_game_stats"
BUILD_TEAM_GAME_STATS = _with(*FACTS) + "SELECT * FROM team_game_stats"

_RECORD = """count(*) AS games, count_if(goals_for > goals_against) AS wins,
       count_if(goals_for < goals_against) AS losses, count_if(goals_for = goals_against) AS ties,
       CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against"""

TEAM_SEASON_RECORD = _with(TEAMS_CTE, GAMES_CTE, FINALS_CTE) + f"""
SELECT season, team_id, {_RECORD} FROM results GROUP BY season, team_id
"""

HOME_AWAY_SPLITS = _with(TEAMS_CTE, GAMES_CTE, FINALS_CTE) + f"""
SELECT season, team_id, side, {_RECORD} FROM results GROUP BY season, team_id, side
"""

HEAD_TO_HEAD = _with(TEAMS_CTE, GAMES_CTE, FINALS_CTE) + """
, pairs AS (
  SELECT season, least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id < away_team_id THEN home_score ELSE away_score END AS ga,
         CASE WHEN home_team_id < away_team_id THEN away_score ELSE home_score END AS gb
  FROM finals WHERE away_team_id IS NOT NULL AND home_team_id <> away_team_id
)
SELECT season, team_a, team_b, count(*) AS games, count_if(ga > gb) AS team_a_wins,
       count_if(gb > ga) AS team_b_wins, count_if(ga = gb) AS ties,
       CAST(sum(ga) AS BIGINT) AS team_a_goals, CAST(sum(gb) AS BIGINT) AS team_b_goals
FROM pairs GROUP BY season, team_a, team_b
"""

GOAL_DIFFERENTIAL_RUNNING = _with(TEAMS_CTE, GAMES_CTE, FINALS_CTE) + """
SELECT season, team_id, game_id, game_date,
  CAST(count(*) OVER w AS INTEGER) AS games_to_date,
  CAST(count_if(goals_for > goals_against) OVER w AS INTEGER) AS wins_to_date,
  CAST(sum(goals_for - goals_against) OVER w AS BIGINT) AS goal_diff_to_date
FROM results WHERE team_id <> opponent_id AND game_date IS NOT NULL AND season IS NOT NULL
WINDOW w AS (PARTITION BY season, team_id ORDER BY game_date, game_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TEAM_ROLLING_FORM = _with(TEAMS_CTE, GAMES_CTE, FINALS_CTE) + """
SELECT season, team_id, game_id, game_date,
  CAST(count(*) OVER w AS INTEGER) AS window_games,
  CAST(count_if(goals_for > goals_against) OVER w AS INTEGER) AS wins_last10,
  CAST(sum(goals_for - goals_against) OVER w AS BIGINT) AS goal_diff_last10
FROM results WHERE team_id <> opponent_id AND game_date IS NOT NULL AND season IS NOT NULL
WINDOW w AS (PARTITION BY season, team_id ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

REST_DAYS = _with(TEAMS_CTE, GAMES_CTE) + """
, per_team AS (
  SELECT DISTINCT team_id, game_id, season, game_date FROM (
    SELECT home_team_id AS team_id, game_id, season, game_date FROM games
    UNION ALL SELECT away_team_id, game_id, season, game_date FROM games
  ) WHERE team_id IS NOT NULL AND game_date IS NOT NULL AND season IS NOT NULL
), r AS (
  SELECT *, CAST(game_date - lag(game_date) OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) AS INTEGER) AS rest_days
  FROM per_team
)
SELECT team_id, game_id, season, game_date, rest_days,
       CASE WHEN rest_days IS NOT NULL THEN rest_days = 1 END AS back_to_back FROM r
"""

GAMES_CALENDAR = _with(TEAMS_CTE, GAMES_CTE) + """
, t AS (
  SELECT game_date, status, home_team_id AS team_id FROM games
  UNION ALL SELECT game_date, status, away_team_id FROM games
)
SELECT g.game_date, g.status, g.games, t.teams FROM
  (SELECT game_date, status, count(*) AS games FROM games GROUP BY ALL) g
  JOIN (SELECT game_date, status, count(DISTINCT team_id) AS teams FROM t GROUP BY ALL) t
  ON g.game_date IS NOT DISTINCT FROM t.game_date AND g.status IS NOT DISTINCT FROM t.status
"""

SCORE_RECONCILIATION = _with(*FACTS, FINALS_CTE) + """
, sides AS (
  SELECT game_id, 'home' AS side, home_team_id AS team_id, home_score AS score FROM finals
  UNION ALL SELECT game_id, 'away', away_team_id, away_score FROM finals
)
SELECT s.game_id, s.side, s.team_id, s.score, t.goals AS line_goals
FROM sides s LEFT JOIN team_game_stats t ON t.game_id = s.game_id AND t.team_id = s.team_id
WHERE t.goals IS NULL OR t.goals <> s.score
"""

TEAM_SEASON_STATS = _with(*FACTS) + """
, j AS (SELECT t.*, g.season FROM team_game_stats t JOIN games g USING (game_id))
SELECT season, team_id, count(*) AS games, CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(shots) AS BIGINT) AS shots,
       CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(power_play_goals) AS BIGINT) AS power_play_goals,
       CASE WHEN sum(shots) > 0 THEN sum(goals) / sum(shots) END AS shooting_pct,
       count(penalty_kill_success) AS pk_known,
       CASE WHEN count(penalty_kill_success) > 0
            THEN count_if(penalty_kill_success) / count(penalty_kill_success) END AS pk_success_rate
FROM j GROUP BY season, team_id
"""

_PGS_GAMES = """
, pg AS (
  SELECT s.*, g.season, g.game_date, g.home_team_id, g.away_team_id
  FROM player_game_stats s JOIN games g USING (game_id)
)"""

PLAYER_SEASON_TOTALS = _with(*FACTS) + _PGS_GAMES + """
, t AS (
  SELECT season, player_id, count(*) AS games, CAST(sum(goals) AS BIGINT) goals, CAST(sum(assists) AS BIGINT) assists,
         CAST(sum(shots) AS BIGINT) shots, CAST(sum(penalty_minutes) AS BIGINT) penalty_minutes,
         CAST(sum(plus_minus) AS BIGINT) plus_minus, CAST(sum(time_on_ice_seconds) AS BIGINT) time_on_ice_seconds
  FROM pg GROUP BY season, player_id
)
SELECT season, player_id, games, goals, assists, coalesce(goals, 0) + coalesce(assists, 0) AS points, shots,
       penalty_minutes, plus_minus, time_on_ice_seconds,
       CASE WHEN shots <> 0 THEN goals / shots END AS shooting_pct
FROM t
"""

PLAYER_CAREER_TOTALS = _with(*FACTS) + _PGS_GAMES + """
SELECT player_id, CAST(count(DISTINCT season) AS INTEGER) AS seasons, min(season) AS first_season,
       max(season) AS last_season, count(*) AS games, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals,
       CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists,
       CAST(coalesce(sum(goals), 0) + coalesce(sum(assists), 0) AS BIGINT) AS points,
       CAST(count(DISTINCT team_id) AS INTEGER) AS teams
FROM pg GROUP BY player_id
"""

PLAYER_GAME_LOG = _with(*FACTS) + _PGS_GAMES + """
SELECT player_id, game_id, season, game_date, team_id,
       CASE WHEN team_id = home_team_id THEN away_team_id WHEN team_id = away_team_id THEN home_team_id END AS opponent_id,
       goals, assists, coalesce(goals, 0) + coalesce(assists, 0) AS points,
       CAST(sum(coalesce(goals, 0) + coalesce(assists, 0)) OVER (PARTITION BY player_id, season
            ORDER BY game_date NULLS FIRST, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS season_points_to_date
FROM pg
"""

PLAYER_POINT_STREAKS = _with(*FACTS) + _PGS_GAMES + """
, r AS (
  SELECT season, player_id, game_id, game_date, coalesce(goals, 0) + coalesce(assists, 0) > 0 AS pt,
         row_number() OVER (PARTITION BY season, player_id ORDER BY game_date, game_id) AS n
  FROM pg WHERE season IS NOT NULL AND game_date IS NOT NULL
), i AS (
  SELECT *, n - row_number() OVER (PARTITION BY season, player_id, pt ORDER BY game_date, game_id) AS island FROM r
), s AS (
  SELECT season, player_id, island, count(*) AS len, min(n) AS first_n, arg_min(game_date, n) AS start
  FROM i WHERE pt GROUP BY ALL
), best AS (
  SELECT season, player_id, len, start FROM s
  QUALIFY row_number() OVER (PARTITION BY season, player_id ORDER BY len DESC, first_n) = 1
)
SELECT g.season, g.player_id, g.games, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak, b.start AS streak_start
FROM (SELECT season, player_id, count(*) AS games FROM r GROUP BY ALL) g
LEFT JOIN best b USING (season, player_id)
"""

ICE_TIME_BY_POSITION = _with(*FACTS) + """
SELECT p.position, count(*) AS player_games, count(DISTINCT s.player_id) AS players,
       avg(s.time_on_ice_seconds) AS avg_seconds, CAST(max(s.time_on_ice_seconds) AS BIGINT) AS max_seconds
FROM player_game_stats s JOIN players p USING (player_id)
WHERE s.time_on_ice_seconds IS NOT NULL GROUP BY p.position
"""

TEAM_ROSTERS = _with(*WAREHOUSE[:2]) + """
SELECT team_id, position, count(*) AS players, count(*) FILTER (WHERE active) AS active_players FROM players
WHERE team_id IS NOT NULL GROUP BY ALL
"""

TOP_SCORERS = _with(*FACTS) + _PGS_GAMES + """
, t AS (
  SELECT season, player_id, count(*) AS games, CAST(sum(goals) AS BIGINT) goals, CAST(sum(assists) AS BIGINT) assists,
         coalesce(sum(goals), 0) + coalesce(sum(assists), 0) AS points
  FROM pg WHERE season IS NOT NULL GROUP BY season, player_id
)
SELECT season, CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS rank,
       t.player_id, p.full_name, p.team_id, points, goals, assists
FROM t LEFT JOIN players p USING (player_id) QUALIFY rank <= 10
"""

PLAYER_TEAM_HISTORY = """
WITH r AS (
  SELECT DISTINCT player_id, payload_id, team_id FROM player_records WHERE player_id IS NOT NULL
), m AS (
  SELECT *, row_number() OVER w AS n, lag(team_id) OVER w AS prev_team FROM r
  WINDOW w AS (PARTITION BY player_id ORDER BY payload_id, team_id NULLS FIRST)
), s AS (
  SELECT player_id, payload_id, team_id, n FROM m WHERE n = 1 OR team_id IS DISTINCT FROM prev_team
)
SELECT player_id, payload_id AS from_payload_id,
       lead(payload_id) OVER (PARTITION BY player_id ORDER BY n) AS to_payload_id, team_id,
       lead(payload_id) OVER (PARTITION BY player_id ORDER BY n) IS NULL AS is_current
FROM s
"""

GAME_STATUS_REGRESSIONS = """
WITH r AS (
  SELECT DISTINCT game_id, payload_id, status,
    CASE WHEN lower(trim(status)) IN ('scheduled', 'postponed') THEN 0
         WHEN lower(trim(status)) = 'live' THEN 1 WHEN lower(trim(status)) = 'final' THEN 2 END AS rk
  FROM game_records WHERE game_id IS NOT NULL
), k AS (SELECT * FROM r WHERE rk IS NOT NULL),
p AS (
  SELECT a.game_id, a.payload_id, a.status, a.rk,
         (SELECT max(b.rk) FROM k b WHERE b.game_id = a.game_id AND b.payload_id < a.payload_id) AS prior_rank
  FROM k a
)
SELECT game_id, payload_id, status,
       CASE prior_rank WHEN 0 THEN 'scheduled' WHEN 1 THEN 'live' WHEN 2 THEN 'final' END AS prior_status,
       (SELECT min(c.payload_id) FROM k c WHERE c.game_id = p.game_id AND c.rk = p.prior_rank) AS prior_payload_id
FROM p WHERE rk < prior_rank
"""

TEAM_NAME_VARIANTS = """
SELECT team_id, CAST(count(DISTINCT name) AS INT) AS raw_names,
       CAST(count(DISTINCT lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g')))) AS INT) AS normal_names,
       first(name ORDER BY payload_id DESC, name) AS latest_name
FROM team_records WHERE name IS NOT NULL GROUP BY team_id HAVING count(DISTINCT name) > 1
"""

APPEND_TABLE = _with(LEDGER_CTE) + """
SELECT * FROM run_state WHERE dag_id IS NOT NULL AND source IS NOT NULL AND endpoint IS NOT NULL
"""

JDBC_ROUNDTRIP = RUN_LEDGER_STATE

APPLY_DEFAULTS = _with(TEAMS_CTE, standings_elements_cte()) + """
SELECT id, position, season, team_id, snapshot_date, wins, losses, ot_losses, points FROM standing_rows
"""

BUILD_STANDINGS_SNAPSHOT = _with(TEAMS_CTE, standings_elements_cte()) + """
SELECT CAST(row_number() OVER (ORDER BY snapshot_date NULLS FIRST, season NULLS FIRST, team_id NULLS FIRST) AS BIGINT) AS id,
       season, team_id, snapshot_date, wins, losses, ot_losses, points
FROM snapshots
"""

STANDINGS_BACKFILL = _with(TEAMS_CTE, standings_elements_cte(dated_only=True)) + "SELECT * FROM snapshots"

STANDINGS_LATEST = _with(TEAMS_CTE, standings_elements_cte()) + """
, latest AS (
  SELECT * FROM snapshots WHERE season IS NOT NULL AND team_id IS NOT NULL AND snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, team_id ORDER BY snapshot_date DESC) = 1
)
SELECT season, team_id, snapshot_date, wins, losses, ot_losses, points,
       CAST(CASE WHEN points IS NOT NULL THEN rank() OVER (PARTITION BY season ORDER BY points DESC NULLS LAST) END AS INTEGER) AS rank
FROM latest
"""

STANDINGS_DAILY_MOVEMENT = _with(TEAMS_CTE, standings_elements_cte()) + """
SELECT season, team_id, snapshot_date, points,
       lag(snapshot_date) OVER w AS prev_date, CAST(points - lag(points) OVER w AS INTEGER) AS points_change
FROM snapshots WHERE season IS NOT NULL AND team_id IS NOT NULL AND snapshot_date IS NOT NULL
WINDOW w AS (PARTITION BY season, team_id ORDER BY snapshot_date)
"""

COUNT_RECORDS = """
WITH d AS (SELECT id, payload, json_extract(payload, '$.standings') AS s FROM raw_payloads)
SELECT id,
  CAST(CASE WHEN json_type(payload) <> 'OBJECT' THEN NULL
       WHEN s IS NULL THEN 0
       WHEN json_type(s) = 'ARRAY' THEN json_array_length(s)
       WHEN json_type(s) = 'OBJECT' THEN len(json_keys(s))
       WHEN json_type(s) = 'VARCHAR' THEN length(json_extract_string(s, '$')) END AS INTEGER) AS records,
  (json_type(payload) = 'OBJECT' AND (s IS NULL OR json_type(s) IN ('ARRAY', 'OBJECT', 'VARCHAR'))) AS countable
FROM d
"""

DAILY_INGESTION = _with(RESPONSES_CTE) + """
SELECT request_id, attempt, endpoint, run_id, CASE WHEN failure IS NULL THEN 'success' ELSE 'failed' END AS status,
       failure, CAST(CASE WHEN failure IS NULL THEN records ELSE 0 END AS INTEGER) AS records_fetched,
       well_formed AS landed, payload_id
FROM numbered
"""

OPEN_RUNS = _with(RESPONSES_CTE) + """
SELECT request_id, attempt, run_id, 'league_ingestion' AS dag_id, 'league_api' AS source, endpoint,
       TIMESTAMP '2025-07-02 00:00:00' AS started_at, CAST(NULL AS TIMESTAMP) AS finished_at, 'running' AS status,
       0 AS records_fetched, CAST(NULL AS VARCHAR) AS error_message
FROM numbered
"""

FAIL_RUNS = _with(RESPONSES_CTE) + f"""
SELECT request_id, attempt, failure, 'failed' AS status, TIMESTAMP '2025-07-02 00:00:00' AS finished_at,
       0 AS records_fetched, {_ERROR_TEXT} AS error_message
FROM numbered WHERE failure IS NOT NULL
"""

FETCH_RETRY_REPORT = _with(RESPONSES_CTE) + """
SELECT request_id, CAST(count(*) AS INTEGER) AS attempts, max(attempt) AS final_attempt,
       arg_max(http_status, attempt) AS final_status,
       arg_max(CASE WHEN NOT http_ok THEN 'http_error' WHEN NOT well_formed THEN 'malformed' ELSE 'ok' END, attempt)
         AS final_outcome,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM outcomes GROUP BY request_id
"""

ENDPOINT_ERROR_RATES = _with(RESPONSES_CTE) + """
SELECT CAST(fetched_at AS DATE) AS fetch_date, split_part(endpoint, '/', 2) AS family, count(*) AS responses,
       count_if(NOT http_ok) AS http_errors, count_if(http_ok AND NOT well_formed) AS malformed,
       (count_if(NOT http_ok) + count_if(http_ok AND NOT well_formed)) / count(*) AS error_rate
FROM outcomes GROUP BY ALL
"""

PAYLOAD_COUNTS_CTE = """
payload_counts AS (
  SELECT r.run_id, count(*) AS payloads, bool_and(c.records IS NOT NULL) AS countable, sum(c.records) AS records
  FROM raw_payloads r JOIN record_counts c USING (id) WHERE r.run_id IS NOT NULL GROUP BY r.run_id
)"""

LEDGER_COUNT_AUDIT = _with(LEDGER_CTE) + ", record_counts AS (" + COUNT_RECORDS.strip() + "), " + PAYLOAD_COUNTS_CTE.strip() + """
SELECT s.run_id, s.records_fetched AS logged, CAST(CASE WHEN p.countable THEN p.records END AS INTEGER) AS recounted
FROM run_state s JOIN payload_counts p USING (run_id)
WHERE s.status = 'success'
  AND (s.records_fetched IS DISTINCT FROM CAST(CASE WHEN p.countable THEN p.records END AS INTEGER)
       OR NOT p.countable)
"""

CLOSE_RUNS = _with(LEDGER_CTE) + ", record_counts AS (" + COUNT_RECORDS.strip() + "), " + PAYLOAD_COUNTS_CTE.strip() + """
SELECT s.run_id, 'success' AS status, TIMESTAMP '2025-07-02 00:00:00' AS finished_at,
       CAST(p.records AS INTEGER) AS records_fetched, CAST(NULL AS VARCHAR) AS error_message
FROM run_state s JOIN payload_counts p USING (run_id)
WHERE s.status = 'running' AND p.countable
"""

SHRED_ROSTER_PLAYERS = """
WITH docs AS (
  SELECT id, payload, json_extract(payload, '$.roster') AS r FROM raw_payloads
  WHERE json_type(payload) = 'OBJECT' AND json_type(json_extract(payload, '$.roster')) = 'ARRAY'
), idx AS (SELECT id, payload, r, unnest(range(CAST(json_array_length(r) AS BIGINT))) AS pos FROM docs),
el AS (SELECT id, payload, pos, json_extract(r, '$[' || pos || ']') AS e FROM idx)
SELECT id, CAST(pos AS INTEGER) AS position_in_array,
  CASE WHEN json_type(json_extract(payload, '$.team')) = 'VARCHAR' THEN json_extract_string(payload, '$.team') END AS team_abbrev,
  CASE WHEN json_type(json_extract(e, '$.player_id')) IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(e, '$.player_id') AS BIGINT) END AS player_id,
  CASE WHEN json_type(json_extract(e, '$.name')) = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
  CASE WHEN json_type(json_extract(e, '$.position')) = 'VARCHAR' THEN json_extract_string(e, '$.position') END AS position,
  """ + _int_or_null("json_extract(e, '$.sweater')") + """ AS sweater
FROM el WHERE json_type(e) = 'OBJECT'
"""

PAYLOAD_TOP_KEYS = """
WITH t AS (
  SELECT split_part(endpoint, '/', 2) AS family,
    CASE json_type(payload) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS root_type,
    CASE WHEN json_type(payload) = 'OBJECT' THEN list_sort(list_distinct(json_keys(payload))) END AS top_keys,
    fetched_at
  FROM raw_payloads
)
SELECT family, root_type, top_keys, count(*) AS payloads, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM t GROUP BY ALL
"""

STREAM_RUN_LEDGER = RUN_LEDGER_STATE

STREAM_LATEST_PAYLOAD_PER_ENDPOINT = """
SELECT endpoint, id, fetched_at, payload FROM raw_payloads
QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY id DESC) = 1
"""

STREAM_BOX_SCORES = """
SELECT game_id, team_id, CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(shots) AS BIGINT) AS shots,
       CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(power_play_goals) AS BIGINT) AS power_play_goals,
       bool_and(penalty_kill_success) AS penalty_kill_success
FROM (SELECT DISTINCT * FROM stat_lines) GROUP BY game_id, team_id
"""

STREAM_STANDINGS_SNAPSHOT = _with(TEAMS_CTE, standings_elements_cte()) + "SELECT * FROM snapshots"

STREAM_FETCH_FAILURE_RATE = _with(RESPONSES_CTE) + """
SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMP) AS window_start, count(*) AS responses,
       count_if(coalesce(failure IN ('http_error', 'malformed'), false)) AS failed,
       count_if(coalesce(failure IN ('http_error', 'malformed'), false)) / count(*) AS failure_rate
FROM outcomes WHERE fetched_at IS NOT NULL GROUP BY 1
"""

LOAD_DATABASE = _with(LEDGER_CTE) + """,
accepted AS (SELECT * FROM run_state WHERE dag_id IS NOT NULL AND source IS NOT NULL AND endpoint IS NOT NULL)
SELECT p.id, p.run_id, p.endpoint, p.fetched_at, p.payload, r.status, r.records_fetched
FROM raw_payloads p LEFT JOIN accepted r ON r.run_id = p.run_id
WHERE p.run_id IS NULL OR r.run_id IS NOT NULL
"""

PREGAME_FEATURES = _with(TEAMS_CTE, GAMES_CTE, FINALS_CTE, standings_elements_cte()) + """,
sides AS (
  SELECT DISTINCT game_id, season, game_date, unnest([home_team_id, away_team_id]) AS team_id
  FROM games WHERE season IS NOT NULL AND game_date IS NOT NULL
),
known AS (
  SELECT s.game_id, s.team_id,
    (SELECT count(*) FROM results r WHERE r.season = s.season AND r.team_id = s.team_id AND r.opponent_id <> r.team_id
       AND r.game_date < s.game_date) AS games,
    (SELECT count(*) FROM results r WHERE r.season = s.season AND r.team_id = s.team_id AND r.opponent_id <> r.team_id
       AND r.game_date < s.game_date AND r.goals_for > r.goals_against) AS wins,
    (SELECT max({'d': p.snapshot_date, 'p': p.points}) FROM snapshots p WHERE p.season = s.season AND p.team_id = s.team_id
       AND p.snapshot_date < s.game_date).p AS points,
    (SELECT date_diff('day', max(o.game_date), s.game_date) FROM sides o WHERE o.season = s.season AND o.team_id = s.team_id
       AND (o.game_date < s.game_date OR (o.game_date = s.game_date AND o.game_id < s.game_id))) AS rest_days
  FROM sides s WHERE s.team_id IS NOT NULL
)
SELECT g.game_id, g.season, g.game_date, g.home_team_id, g.away_team_id, h.games AS home_games, a.games AS away_games,
       CASE WHEN h.games > 0 THEN h.wins / h.games END AS home_win_share,
       CASE WHEN a.games > 0 THEN a.wins / a.games END AS away_win_share,
       h.points AS home_points, a.points AS away_points, h.rest_days AS home_rest_days, a.rest_days AS away_rest_days,
       (SELECT f.home_score > f.away_score FROM finals f WHERE f.game_id = g.game_id) AS home_won
FROM games g
JOIN known h ON h.game_id = g.game_id AND h.team_id = g.home_team_id
JOIN known a ON a.game_id = g.game_id AND a.team_id = g.away_team_id
WHERE g.home_team_id <> g.away_team_id
"""

_LINE_SUMS = ", ".join(
    f"CAST(sum(CASE WHEN json_extract(e, '$.{c}') IS NULL THEN 0 WHEN json_type(json_extract(e, '$.{c}')) IN ('BIGINT', 'UBIGINT') "
    f"THEN CAST(json_extract_string(e, '$.{c}') AS BIGINT) END) AS BIGINT) AS {c}"
    for c in ("goals", "assists", "shots", "plus_minus", "penalty_minutes")
)

GAME_STATS_FROM_PAYLOADS = _with(*WAREHOUSE) + f""",
summaries AS (
  SELECT id, CAST(json_extract_string(payload, '$.game.game_id') AS BIGINT) AS game_id, json_extract(payload, '$.lines') AS l
  FROM raw_payloads
  WHERE json_type(payload) = 'OBJECT' AND json_type(json_extract(payload, '$.lines')) = 'ARRAY'
    AND json_type(json_extract(payload, '$.game')) = 'OBJECT'
    AND json_type(json_extract(payload, '$.game.game_id')) IN ('BIGINT', 'UBIGINT')
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(payload, '$.game.game_id') ORDER BY id DESC) = 1
),
places AS (SELECT id, game_id, l, unnest(range(CAST(json_array_length(l) AS BIGINT))) AS pos FROM summaries),
elements AS (SELECT id, game_id, json_extract(l, '$[' || pos || ']') AS e FROM places),
sums AS (
  SELECT game_id, CAST(json_extract_string(e, '$.player_id') AS BIGINT) AS player_id,
         min(CAST(json_extract_string(e, '$.team_id') AS BIGINT)) AS team_id,
         max(CAST(json_extract_string(e, '$.team_id') AS BIGINT)) AS other_team, id AS payload_id, {_LINE_SUMS},
         CAST(sum(CASE WHEN json_extract(e, '$.toi') IS NULL THEN 0
             WHEN json_type(json_extract(e, '$.toi')) = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(e, '$.toi'), '[0-9]+:[0-5][0-9]')
             THEN CAST(split_part(json_extract_string(e, '$.toi'), ':', 1) AS BIGINT) * 60
                  + CAST(split_part(json_extract_string(e, '$.toi'), ':', 2) AS BIGINT) END) AS BIGINT) AS time_on_ice_seconds
  FROM elements
  WHERE json_type(e) = 'OBJECT' AND json_type(json_extract(e, '$.player_id')) IN ('BIGINT', 'UBIGINT')
    AND json_type(json_extract(e, '$.team_id')) IN ('BIGINT', 'UBIGINT')
  GROUP BY ALL
)
SELECT * EXCLUDE (other_team) FROM sums
WHERE team_id = other_team AND game_id IN (SELECT game_id FROM games) AND player_id IN (SELECT player_id FROM players)
  AND team_id IN (SELECT team_id FROM teams)
"""

PLAN_BACKFILL = _with(*WAREHOUSE) + ", record_counts AS (" + COUNT_RECORDS.strip() + """),
wanted AS (
  SELECT '/standings/' || strftime(d, '%Y-%m-%d') AS endpoint, 'standings' AS kind, strftime(d, '%Y-%m-%d') AS subject
  FROM (SELECT unnest(generate_series(DATE '2024-01-01', (SELECT CAST(max(fetched_at) AS DATE) FROM raw_payloads), INTERVAL 1 DAY)) AS d)
  UNION ALL SELECT '/games/' || game_id || '/summary', 'game', CAST(game_id AS VARCHAR) FROM games WHERE lower(trim(status)) = 'final'
  UNION ALL SELECT '/players/' || player_id || '/profile', 'player', CAST(player_id AS VARCHAR) FROM players
),
covered AS (
  SELECT endpoint, CAST(fetched_at AS DATE) AS day FROM raw_payloads JOIN record_counts USING (id) WHERE countable
)
SELECT * FROM wanted
WHERE endpoint NOT IN (SELECT endpoint FROM covered)
  AND NOT (kind = 'standings' AND subject IN (SELECT strftime(day, '%Y-%m-%d') FROM covered WHERE endpoint = '/standings/current'))
"""

STREAM_SCORE_CHANGES = """
WITH records AS (
  SELECT game_id, payload_id, lower(trim(status)) AS status, home_score, away_score
  FROM game_records WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, payload_id ORDER BY home_score NULLS FIRST, away_score NULLS FIRST,
                             lower(trim(status)) NULLS FIRST) = 1
),
followed AS (
  SELECT *, row_number() OVER w = 1 AS first, lag(status) OVER w AS old_status, lag(home_score) OVER w AS old_home,
         lag(away_score) OVER w AS old_away
  FROM records WINDOW w AS (PARTITION BY game_id ORDER BY payload_id)
)
SELECT game_id, payload_id, status, home_score, away_score,
       coalesce(home_score, 0) - coalesce(old_home, 0) AS home_change,
       coalesce(away_score, 0) - coalesce(old_away, 0) AS away_change
FROM followed
WHERE first OR status IS DISTINCT FROM old_status OR home_score IS DISTINCT FROM old_home
      OR away_score IS DISTINCT FROM old_away
"""

REFRESH_WAREHOUSE = _with(*FACTS, standings_elements_cte()) + """
SELECT 'teams' AS table_name, (SELECT count(*) FROM teams) AS accepted,
       (SELECT count(*) FROM teams_latest WHERE name IS NULL) AS refused
UNION ALL SELECT 'players', (SELECT count(*) FROM players),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM player_records WHERE player_id IS NULL))
       + (SELECT count(*) FROM players_latest) - (SELECT count(*) FROM players)
UNION ALL SELECT 'games', (SELECT count(*) FROM games),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM game_records WHERE game_id IS NULL))
       + (SELECT count(*) FROM games_latest) - (SELECT count(*) FROM games)
UNION ALL SELECT 'seasons', (SELECT count(DISTINCT season) FROM games), 0
UNION ALL SELECT 'player_game_stats', (SELECT count(*) FROM player_game_stats),
       (SELECT count(*) FROM pgs_candidates) - (SELECT count(*) FROM player_game_stats)
UNION ALL SELECT 'team_game_stats', (SELECT count(*) FROM team_game_stats),
       (SELECT count(*) FROM tgs_candidates) - (SELECT count(*) FROM team_game_stats)
UNION ALL SELECT 'standings_snapshot', (SELECT count(*) FROM snapshots),
       (SELECT count(*) FROM standing_best) - (SELECT count(*) FROM snapshots)
"""

LOAD_DECLARED_TABLES = _with(*FACTS, LEDGER_CTE, standings_elements_cte()) + f""",
accepted_runs AS (SELECT * FROM run_state WHERE dag_id IS NOT NULL AND source IS NOT NULL AND endpoint IS NOT NULL),
stat_rows AS (SELECT DISTINCT game_id, player_id, team_id FROM lines WHERE player_id IS NOT NULL),
judged AS (
  SELECT 'ingestion_runs' AS table_name, false AS wrong_type,
         dag_id IS NULL OR source IS NULL OR endpoint IS NULL AS missing_value, false AS repeated_key, false AS missing_parent
  FROM run_state
  UNION ALL SELECT 'raw_api_payloads', false, endpoint IS NULL OR payload IS NULL, count(*) OVER (PARTITION BY id) > 1,
         run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM accepted_runs)
  FROM raw_payloads
  UNION ALL SELECT 'teams', false, name IS NULL, false, false FROM teams_latest
  UNION ALL SELECT 'players', birth_date IS NOT NULL AND {strict_date('birth_date')} IS NULL, full_name IS NULL, false,
         team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams)
  FROM players_latest
  UNION ALL SELECT 'games', game_date IS NOT NULL AND {strict_date('game_date')} IS NULL, false, false,
         coalesce(home_team_id NOT IN (SELECT team_id FROM teams), false)
         OR coalesce(away_team_id NOT IN (SELECT team_id FROM teams), false)
  FROM games_latest
  UNION ALL SELECT DISTINCT 'seasons:' || season, false, false, false, false FROM games WHERE season IS NOT NULL
  UNION ALL SELECT 'player_game_stats', false, false, count(*) OVER (PARTITION BY game_id, player_id) > 1,
         game_id NOT IN (SELECT game_id FROM games) OR player_id NOT IN (SELECT player_id FROM players)
         OR coalesce(team_id NOT IN (SELECT team_id FROM teams), false)
  FROM stat_rows
  UNION ALL SELECT 'team_game_stats', false, false, false,
         game_id NOT IN (SELECT game_id FROM games) OR coalesce(team_id NOT IN (SELECT team_id FROM teams), false)
  FROM tgs_candidates
  UNION ALL SELECT 'standings_snapshot', bad, false, false,
         coalesce(team_id NOT IN (SELECT team_id FROM teams), false)
  FROM standing_best
)
SELECT split_part(table_name, ':', 1) AS table_name,
       count_if(NOT (wrong_type OR missing_value OR repeated_key OR missing_parent)) AS accepted,
       count_if(wrong_type) AS wrong_type, count_if(missing_value AND NOT wrong_type) AS missing_value,
       count_if(repeated_key AND NOT (wrong_type OR missing_value)) AS repeated_key,
       count_if(missing_parent AND NOT (wrong_type OR missing_value OR repeated_key)) AS missing_parent
FROM judged GROUP BY 1
"""

STUCK_RUNS = _with(LEDGER_CTE) + """
SELECT run_id, endpoint, started_at,
       (epoch_us(TIMESTAMP '2025-07-02 00:00:00') - epoch_us(started_at)) / 3.6e9 AS hours_open
FROM run_state
WHERE status = 'running' AND started_at IS NOT NULL AND started_at < TIMESTAMP '2025-07-01 00:00:00'
"""

REFERENCE = {
    "read_responses": READ_RESPONSES,
    "split_http_errors": SPLIT_HTTP_ERRORS,
    "request_coverage": REQUEST_COVERAGE,
    "run_ledger_state": RUN_LEDGER_STATE,
    "run_outcomes_daily": RUN_OUTCOMES_DAILY,
    "run_failure_breakdown": RUN_FAILURE_BREAKDOWN,
    "run_durations": RUN_DURATIONS,
    "latest_payload": LATEST_PAYLOAD,
    "latest_payload_per_endpoint": LATEST_PAYLOAD_PER_ENDPOINT,
    "assign_ids": ASSIGN_IDS,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "conform_types": CONFORM_TYPES,
    "build_teams": BUILD_TEAMS,
    "build_players": BUILD_PLAYERS,
    "build_games": BUILD_GAMES,
    "build_seasons": BUILD_SEASONS,
    "build_player_game_stats": BUILD_PLAYER_GAME_STATS,
    "build_team_game_stats": BUILD_TEAM_GAME_STATS,
    "team_season_record": TEAM_SEASON_RECORD,
    "home_away_splits": HOME_AWAY_SPLITS,
    "head_to_head": HEAD_TO_HEAD,
    "goal_differential_running": GOAL_DIFFERENTIAL_RUNNING,
    "team_rolling_form": TEAM_ROLLING_FORM,
    "rest_days": REST_DAYS,
    "games_calendar": GAMES_CALENDAR,
    "score_reconciliation": SCORE_RECONCILIATION,
    "team_season_stats": TEAM_SEASON_STATS,
    "player_season_totals": PLAYER_SEASON_TOTALS,
    "player_career_totals": PLAYER_CAREER_TOTALS,
    "player_game_log": PLAYER_GAME_LOG,
    "player_point_streaks": PLAYER_POINT_STREAKS,
    "ice_time_by_position": ICE_TIME_BY_POSITION,
    "team_rosters": TEAM_ROSTERS,
    "top_scorers": TOP_SCORERS,
    "player_team_history": PLAYER_TEAM_HISTORY,
    "game_status_regressions": GAME_STATUS_REGRESSIONS,
    "team_name_variants": TEAM_NAME_VARIANTS,
    "append_table": APPEND_TABLE,
    "jdbc_roundtrip": JDBC_ROUNDTRIP,
    "apply_defaults": APPLY_DEFAULTS,
    "build_standings_snapshot": BUILD_STANDINGS_SNAPSHOT,
    "standings_backfill": STANDINGS_BACKFILL,
    "standings_latest": STANDINGS_LATEST,
    "standings_daily_movement": STANDINGS_DAILY_MOVEMENT,
    "count_records": COUNT_RECORDS,
    "stuck_runs": STUCK_RUNS,
    "daily_ingestion": DAILY_INGESTION,
    "open_runs": OPEN_RUNS,
    "fail_runs": FAIL_RUNS,
    "fetch_retry_report": FETCH_RETRY_REPORT,
    "endpoint_error_rates": ENDPOINT_ERROR_RATES,
    "ledger_count_audit": LEDGER_COUNT_AUDIT,
    "close_runs": CLOSE_RUNS,
    "shred_roster_players": SHRED_ROSTER_PLAYERS,
    "payload_top_keys": PAYLOAD_TOP_KEYS,
    "stream_run_ledger": STREAM_RUN_LEDGER,
    "stream_latest_payload_per_endpoint": STREAM_LATEST_PAYLOAD_PER_ENDPOINT,
    "stream_box_scores": STREAM_BOX_SCORES,
    "stream_standings_snapshot": STREAM_STANDINGS_SNAPSHOT,
    "stream_fetch_failure_rate": STREAM_FETCH_FAILURE_RATE,
    "refresh_warehouse": REFRESH_WAREHOUSE,
    "load_database": LOAD_DATABASE,
    "pregame_features": PREGAME_FEATURES,
    "game_stats_from_payloads": GAME_STATS_FROM_PAYLOADS,
    "plan_backfill": PLAN_BACKFILL,
    "stream_score_changes": STREAM_SCORE_CHANGES,
    "load_declared_tables": LOAD_DECLARED_TABLES,
}


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return dict(REFERENCE)
