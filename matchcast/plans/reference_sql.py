"""Reference SQL for the history and forecast jobs, for DuckDB.

Each constant states, in plain SQL over the project's tables (registered as
views under their own names), what one job returns.  The test suite runs
both and compares the rows.  Shared steps are written once as CTE fragments.
"""

from __future__ import annotations

from matchcast.operators.features import MEASURES, WINDOWS

# Alias map, canonical names, result code and the first-loaded row per match key.
_CLEAN_CTES = """
amap AS (SELECT alias, any_value(canonical) AS canonical FROM team_aliases GROUP BY alias),
canon AS (
  SELECT r.record_id, r.loaded_at, r.league, r.match_date,
         coalesce(ah.canonical, r.home_team) AS home_team,
         coalesce(aa.canonical, r.away_team) AS away_team,
         r.home_goals, r.away_goals,
         CASE WHEN r.result IS NULL OR length(r.result) = 0 THEN NULL
              ELSE upper(substr(r.result, 1, 1)) END AS code,
         r.odds_home, r.odds_draw, r.odds_away
  FROM match_results r
  LEFT JOIN amap ah ON r.home_team = ah.alias
  LEFT JOIN amap aa ON r.away_team = aa.alias),
coded AS (
  SELECT * FROM canon
  WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND code IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, match_date, home_team, away_team
                               ORDER BY loaded_at, record_id) AS rn
  FROM coded),
clean AS (
  SELECT record_id AS match_id, league,
         CAST(year(match_date) + CASE WHEN month(match_date) >= 8 THEN 1 ELSE 0 END AS INTEGER) AS season,
         match_date, home_team, away_team,
         CAST(home_goals AS INTEGER) AS home_goals, CAST(away_goals AS INTEGER) AS away_goals,
         code AS result,
         CASE WHEN isnan(odds_home) THEN NULL ELSE odds_home END AS odds_home,
         CASE WHEN isnan(odds_draw) THEN NULL ELSE odds_draw END AS odds_draw,
         CASE WHEN isnan(odds_away) THEN NULL ELSE odds_away END AS odds_away
  FROM ranked WHERE rn = 1)"""

_TEAM_ROWS_CTE = """
sides AS (
  SELECT league, match_id, match_date, season, home_team AS team, away_team AS opp, 1 AS is_home,
         home_goals AS gf, away_goals AS ga FROM clean
  UNION ALL
  SELECT league, match_id, match_date, season, away_team, home_team, 0, away_goals, home_goals FROM clean),
team_rows AS (
  SELECT league, match_id, match_date, season, team, opp, CAST(is_home AS INTEGER) AS is_home, gf, ga,
         gf - ga AS gd,
         CASE WHEN gf > ga THEN 1 ELSE 0 END AS win,
         CASE WHEN gf = ga THEN 1 ELSE 0 END AS draw,
         CASE WHEN gf < ga THEN 1 ELSE 0 END AS loss,
         3 * (CASE WHEN gf > ga THEN 1 ELSE 0 END) + (CASE WHEN gf = ga THEN 1 ELSE 0 END) AS points,
         CASE WHEN ga = 0 THEN 1 ELSE 0 END AS cs,
         CASE WHEN gf > 0 AND ga > 0 THEN 1 ELSE 0 END AS btts
  FROM sides)"""

_ODDS_CTE = """
odds AS (
  SELECT *,
    coalesce(1.0 / nullif(odds_home, 0), 0) + coalesce(1.0 / nullif(odds_draw, 0), 0)
      + coalesce(1.0 / nullif(odds_away, 0), 0) AS s,
    coalesce(odds_home = 0 OR odds_draw = 0 OR odds_away = 0, false) AS zero
  FROM clean),
implied AS (
  SELECT *,
    CASE WHEN zero OR NOT (s > 0) OR isinf(s) THEN NULL ELSE (1.0 / odds_home) / s END AS odds_p_home,
    CASE WHEN zero OR NOT (s > 0) OR isinf(s) THEN NULL ELSE (1.0 / odds_draw) / s END AS odds_p_draw,
    CASE WHEN zero OR NOT (s > 0) OR isinf(s) THEN NULL ELSE (1.0 / odds_away) / s END AS odds_p_away
  FROM odds)"""

# Latest forecast per fixture, normalised; invalid rows dropped.
_FORECAST_CTES = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league, match_date, home_team, away_team
                                 ORDER BY issued_at DESC, forecast_id DESC) AS rn
    FROM fixture_forecasts) WHERE rn = 1),
usable AS (
  SELECT forecast_id, league, match_date, home_team, away_team,
         p_home / (p_home + p_draw + p_away) AS p_home,
         p_draw / (p_home + p_draw + p_away) AS p_draw,
         p_away / (p_home + p_draw + p_away) AS p_away
  FROM latest
  WHERE p_home IS NOT NULL AND p_draw IS NOT NULL AND p_away IS NOT NULL AND p_home + p_draw + p_away > 0)"""

_MATCHED_CTE = """
matched AS (
  SELECT u.*, c.season, c.result FROM usable u
  JOIN clean c USING (league, match_date, home_team, away_team))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CLEAN_MATCH_BASE = _with(_CLEAN_CTES) + "SELECT * FROM clean"

CANONICALIZE_TEAMS = _with(_CLEAN_CTES) + "SELECT record_id, home_team, away_team FROM canon"

DEDUPE_ROWS = """
SELECT record_id, league, match_date, home_team, away_team, home_goals, away_goals, result,
       odds_home, odds_draw, odds_away
FROM (SELECT *, row_number() OVER (
        PARTITION BY league, match_date, home_team, away_team, home_goals, away_goals, result,
                     odds_home, odds_draw, odds_away
        ORDER BY loaded_at, record_id) AS rn
      FROM match_results) WHERE rn = 1"""

DEDUPE_MATCHES = _with(_CLEAN_CTES) + """
SELECT record_id, league, match_date, home_team, away_team, n_rows FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY league, match_date, home_team, away_team) AS n_rows
  FROM canon WINDOW w AS (PARTITION BY league, match_date, home_team, away_team ORDER BY loaded_at, record_id))
WHERE rn = 1"""

DROP_INCOMPLETE = """
SELECT record_id, league, match_date, home_team, away_team, result FROM match_results
WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND result IS NOT NULL AND length(result) > 0"""

LABEL_OUTCOMES = """
SELECT record_id, rc AS result_code, gc AS goal_code,
       CASE WHEN rc IS NULL OR gc IS NULL THEN NULL ELSE rc = gc END AS agrees
FROM (SELECT record_id,
        CASE WHEN result IS NULL OR length(result) = 0 THEN NULL ELSE upper(substr(result, 1, 1)) END AS rc,
        CASE WHEN home_goals IS NULL OR away_goals IS NULL THEN NULL
             WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A' ELSE 'D' END AS gc
      FROM match_results)"""

ADD_SEASON_CALENDAR = """
SELECT record_id,
       CAST(year(match_date) + CASE WHEN month(match_date) >= 8 THEN 1 ELSE 0 END AS INTEGER) AS season,
       CAST((month(match_date) + 4) % 12 + 1 AS INTEGER) AS mos
FROM match_results"""

PROFILE_MATCHES = _with(_CLEAN_CTES) + """
SELECT league, count(*) AS n_rows,
       count(DISTINCT (match_date, home_team, away_team)) AS n_matches,
       count(*) - count(DISTINCT (match_date, home_team, away_team)) AS duplicates_removed,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM coded GROUP BY league"""

MATCHES_PER_SEASON = _with(_CLEAN_CTES) + """
SELECT league, season, count(*) AS n_matches FROM clean GROUP BY league, season"""

LATEST_SEASONS_PER_LEAGUE = _with(_CLEAN_CTES) + """
SELECT league, season, n_matches FROM (
  SELECT league, season, count(*) AS n_matches,
         row_number() OVER (PARTITION BY league ORDER BY season DESC) AS r
  FROM clean GROUP BY league, season) WHERE r <= 15"""

OUTCOME_SHARES = _with(_CLEAN_CTES) + """
SELECT league, result, n_matches,
       round_even(n_matches * 100.0 / sum(n_matches) OVER (PARTITION BY league) * 10, 0) / 10 AS share_pct
FROM (SELECT league, result, count(*) AS n_matches FROM clean GROUP BY league, result)"""

ASSIGN_MATCH_IDS = _with(_CLEAN_CTES) + """
SELECT league, match_id,
       row_number() OVER (PARTITION BY league ORDER BY match_date, home_team, away_team) - 1 AS mid
FROM clean"""

DISTINCT_TEAMS = _with(_CLEAN_CTES) + """
SELECT DISTINCT league, season, home_team AS team FROM clean
UNION SELECT DISTINCT league, season, away_team FROM clean"""

ROSTER_DIFF = _with(_CLEAN_CTES) + """,
roster AS (
  SELECT DISTINCT r.league, r.season AS roster_season, coalesce(a.canonical, r.team) AS team
  FROM season_rosters r LEFT JOIN amap a ON r.team = a.alias),
dseason AS (
  SELECT r.league, r.roster_season, max(c.season) AS season
  FROM (SELECT DISTINCT league, roster_season FROM roster) r
  JOIN clean c ON c.league = r.league AND c.season < r.roster_season
  GROUP BY r.league, r.roster_season),
data AS (
  SELECT DISTINCT d.league, d.roster_season, t.team FROM dseason d
  JOIN (SELECT league, season, home_team AS team FROM clean
        UNION SELECT league, season, away_team FROM clean) t
    ON t.league = d.league AND t.season = d.season)
SELECT league, team, 'only_in_data' AS side FROM data
WHERE (league, roster_season, team) NOT IN (SELECT (league, roster_season, team) FROM roster)
UNION ALL
SELECT league, team, 'only_in_roster' FROM roster
WHERE (league, roster_season, team) NOT IN (SELECT (league, roster_season, team) FROM data)"""

UNKNOWN_TEAM_NAMES = """
WITH used AS (
  SELECT league, home_team AS spelling FROM match_results WHERE home_team IS NOT NULL
  UNION ALL SELECT league, away_team FROM match_results WHERE away_team IS NOT NULL),
known AS (SELECT alias AS name FROM team_aliases UNION SELECT canonical FROM team_aliases)
SELECT league, spelling, count(*) AS n_rows FROM used
WHERE spelling NOT IN (SELECT name FROM known)
GROUP BY league, spelling"""

CONFLICTING_RESULTS = _with(_CLEAN_CTES) + """
SELECT league, match_date, home_team, away_team, count(*) AS n_rows,
       count(DISTINCT (home_goals, away_goals)) AS n_scores
FROM canon
WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND home_goals IS NOT NULL AND away_goals IS NOT NULL
GROUP BY league, match_date, home_team, away_team
HAVING count(DISTINCT (home_goals, away_goals)) >= 2"""

LATE_ARRIVING_RESULTS = """
SELECT record_id, league, match_date, loaded_at,
       CAST(floor((epoch(loaded_at) - epoch(CAST(match_date AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late
FROM match_results
WHERE match_date IS NOT NULL AND epoch(loaded_at) - epoch(CAST(match_date AS TIMESTAMP)) > 30 * 86400"""

SEASON_COMPLETENESS = _with(_CLEAN_CTES) + """,
teams AS (SELECT league, season, count(*) AS n_teams FROM (
  SELECT league, season, home_team AS team FROM clean UNION SELECT league, season, away_team FROM clean)
  GROUP BY league, season),
pairs AS (SELECT league, season, home_team, away_team, count(*) AS n FROM clean
  GROUP BY league, season, home_team, away_team)
SELECT t.league, t.season, t.n_teams, p.n_matches, t.n_teams * (t.n_teams - 1) AS expected,
       t.n_teams * (t.n_teams - 1) - p.present AS missing_pairs, p.repeated_pairs
FROM teams t JOIN (
  SELECT league, season, CAST(sum(n) AS BIGINT) AS n_matches,
         count(*) FILTER (WHERE home_team <> away_team) AS present,
         count(*) FILTER (WHERE home_team <> away_team AND n > 1) AS repeated_pairs
  FROM pairs GROUP BY league, season) p USING (league, season)"""

LEAGUE_MEMBERSHIP_CHANGES = _with(_CLEAN_CTES) + """,
teams AS (SELECT league, season, home_team AS team FROM clean UNION SELECT league, season, away_team FROM clean),
seasons AS (SELECT league, season, lag(season) OVER (PARTITION BY league ORDER BY season) AS prev
            FROM (SELECT DISTINCT league, season FROM clean))
SELECT s.league, s.season, t.team, 'joined' AS change FROM seasons s
JOIN teams t ON t.league = s.league AND t.season = s.season
WHERE s.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM teams p WHERE p.league = s.league AND p.season = s.prev AND p.team = t.team)
UNION ALL
SELECT s.league, s.season, p.team, 'left' FROM seasons s
JOIN teams p ON p.league = s.league AND p.season = s.prev
WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.league = s.league AND t.season = s.season AND t.team = p.team)"""

TO_TEAM_ROWS = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + "SELECT * FROM team_rows"

REST_DAYS = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + """
SELECT league, match_id, team, is_home,
       CAST(match_date - lag(match_date) OVER (PARTITION BY league, team ORDER BY match_date, match_id) AS INTEGER)
         AS rest_days
FROM team_rows"""


def _form_select(prefix: str, partition: str) -> str:
    cols = []
    for n in WINDOWS:
        for name, src in MEASURES:
            cols.append(
                f"avg(CAST({src} AS DOUBLE)) OVER (PARTITION BY {partition} ORDER BY match_date, match_id "
                f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS {prefix}{n}_{name}"
            )
    return ",\n       ".join(cols)


def _compat_select(prefix: str) -> str:
    cols = []
    for n in WINDOWS:
        for name, _ in MEASURES:
            cols.append(
                f"avg(x_{name}) OVER (PARTITION BY league ORDER BY team, match_date, match_id "
                f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {prefix}{n}_{name}"
            )
    return ",\n       ".join(cols)


def _lagged(partition: str) -> str:
    return ",\n         ".join(
        f"lag(CAST({src} AS DOUBLE)) OVER (PARTITION BY {partition} ORDER BY match_date, match_id) AS x_{name}"
        for name, src in MEASURES
    )


ROLLING_FORM = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + (
    "SELECT league, match_id, team, is_home,\n       " + _form_select("ovr", "league, team") + "\nFROM team_rows"
)

POINT_IN_TIME_FORM = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + """,
placed AS (
  SELECT t.*, r.loaded_at, row_number() OVER (PARTITION BY t.league, team ORDER BY t.match_date, match_id) AS place
  FROM team_rows t JOIN (SELECT record_id, min(loaded_at) AS loaded_at FROM match_results GROUP BY ALL) r
    ON r.record_id = t.match_id),
earlier AS (
  SELECT c.league, c.match_id, c.team, c.is_home, c.place - e.place AS back, e.gf, e.ga, e.gd, e.points, e.win, e.draw,
         e.loss, e.cs, e.btts, e.loaded_at < CAST(c.match_date AS TIMESTAMPTZ) AS known
  FROM placed c LEFT JOIN placed e ON c.league = e.league AND c.team = e.team AND e.place < c.place),
numbered AS (
  SELECT *, known AND row_number() OVER (PARTITION BY match_id, is_home, known ORDER BY back) <= 5 AS used FROM earlier)
SELECT league, match_id, team, is_home,
       CAST(count(*) FILTER (used) AS INTEGER) AS n_known,
       CAST(count(*) FILTER (NOT known AND back <= 5) AS INTEGER) AS n_missed,
""" + ",\n".join(f"       avg({source}) FILTER (used) AS known5_{name}" for name, source in MEASURES) + """
FROM numbered GROUP BY ALL"""

ROLLING_VENUE_FORM = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + (
    "SELECT league, match_id, team, is_home,\n       "
    + _form_select("ven", "league, team, is_home")
    + "\nFROM team_rows"
)

ROLLING_FORM_COMPAT = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + (
    "SELECT league, match_id, team, is_home,\n       "
    + _compat_select("ovr")
    + "\nFROM (SELECT *,\n         "
    + _lagged("league, team")
    + "\n      FROM team_rows)"
)

ROLLING_VENUE_FORM_COMPAT = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + (
    "SELECT league, match_id, team, is_home,\n       "
    + _compat_select("ven")
    + "\nFROM (SELECT *,\n         "
    + _lagged("league, team, is_home")
    + "\n      FROM team_rows)"
)

REQUIRE_HISTORY = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + """,
ppg AS (SELECT league, match_id, is_home,
          avg(CAST(points AS DOUBLE)) OVER (PARTITION BY league, team ORDER BY match_date, match_id
                                            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS p5
        FROM team_rows)
SELECT c.match_id, c.league, c.season FROM clean c
JOIN ppg h ON h.league = c.league AND h.match_id = c.match_id AND h.is_home = 1
JOIN ppg a ON a.league = c.league AND a.match_id = c.match_id AND a.is_home = 0
WHERE h.p5 IS NOT NULL AND a.p5 IS NOT NULL"""

IMPLIED_PROBABILITIES = _with(_CLEAN_CTES, _ODDS_CTE) + """
SELECT match_id, odds_p_home, odds_p_draw, odds_p_away FROM implied"""

SEASON_STANDINGS = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + """,
tbl AS (
  SELECT league, season, team, count(*) AS played, CAST(sum(win) AS BIGINT) AS won,
         CAST(sum(draw) AS BIGINT) AS drawn, CAST(sum(loss) AS BIGINT) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
         CAST(sum(gf) - sum(ga) AS BIGINT) AS goal_diff, CAST(sum(points) AS BIGINT) AS points
  FROM team_rows WHERE gf IS NOT NULL AND ga IS NOT NULL GROUP BY league, season, team)
SELECT *, CAST(row_number() OVER (PARTITION BY league, season ORDER BY points DESC, team) AS INTEGER) AS rank
FROM tbl"""

HEAD_TO_HEAD_RECORDS = _with(_CLEAN_CTES) + """,
p AS (SELECT league, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
        CASE WHEN home_team = least(home_team, away_team) THEN home_goals ELSE away_goals END AS ag,
        CASE WHEN home_team = least(home_team, away_team) THEN away_goals ELSE home_goals END AS bg
      FROM clean WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL)
SELECT league, team_a, team_b, count(*) AS played,
       count(*) FILTER (WHERE ag > bg) AS a_wins, count(*) FILTER (WHERE ag < bg) AS b_wins,
       count(*) FILTER (WHERE ag = bg) AS draws,
       CAST(sum(ag) AS BIGINT) AS a_goals, CAST(sum(bg) AS BIGINT) AS b_goals
FROM p GROUP BY league, team_a, team_b"""

HOME_ADVANTAGE_BY_SEASON = _with(_CLEAN_CTES) + """
SELECT league, season, count(*) AS n_matches,
       avg(CASE WHEN home_goals > away_goals THEN 1.0 ELSE 0.0 END) AS home_win_share,
       avg(CASE WHEN home_goals = away_goals THEN 1.0 ELSE 0.0 END) AS draw_share,
       avg(CASE WHEN home_goals < away_goals THEN 1.0 ELSE 0.0 END) AS away_win_share,
       avg(CAST(home_goals AS DOUBLE)) AS mean_home_goals, avg(CAST(away_goals AS DOUBLE)) AS mean_away_goals
FROM clean WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL GROUP BY league, season"""

LONGEST_STREAKS = _with(_CLEAN_CTES, _TEAM_ROWS_CTE) + """,
r AS (SELECT league, team, win, loss,
        sum(1 - win) OVER w AS wg, sum(loss) OVER w AS ug
      FROM team_rows WHERE gf IS NOT NULL AND ga IS NOT NULL
      WINDOW w AS (PARTITION BY league, team ORDER BY match_date, match_id ROWS UNBOUNDED PRECEDING)),
wins AS (SELECT league, team, max(n) AS lw FROM (
  SELECT league, team, wg, count(*) AS n FROM r WHERE win = 1 GROUP BY league, team, wg) GROUP BY league, team),
unb AS (SELECT league, team, max(n) AS lu FROM (
  SELECT league, team, ug, count(*) AS n FROM r WHERE loss = 0 GROUP BY league, team, ug) GROUP BY league, team)
SELECT t.league, t.team, CAST(coalesce(lw, 0) AS INTEGER) AS longest_winning,
       CAST(coalesce(lu, 0) AS INTEGER) AS longest_unbeaten
FROM (SELECT DISTINCT league, team FROM r) t
LEFT JOIN wins USING (league, team) LEFT JOIN unb USING (league, team)"""

MARKET_LOG_LOSS = _with(_CLEAN_CTES, _ODDS_CTE) + """
SELECT league, season, count(*) AS n_matches,
       avg(-ln(greatest(CASE result WHEN 'H' THEN odds_p_home WHEN 'D' THEN odds_p_draw
                                    WHEN 'A' THEN odds_p_away END, 1e-15))) AS log_loss,
       avg(CASE WHEN (CASE WHEN odds_p_away >= odds_p_draw AND odds_p_away >= odds_p_home THEN 'A'
                           WHEN odds_p_draw >= odds_p_home THEN 'D' ELSE 'H' END) = result
                THEN 1.0 ELSE 0.0 END) AS accuracy
FROM implied
WHERE odds_p_home IS NOT NULL AND odds_p_draw IS NOT NULL AND odds_p_away IS NOT NULL
GROUP BY league, season"""

BOOKMAKER_MARGIN = _with(_CLEAN_CTES) + """
SELECT league, season, count(*) AS n_matches, avg(m) AS mean_margin, min(m) AS min_margin, max(m) AS max_margin
FROM (SELECT league, season, 1 / odds_home + 1 / odds_draw + 1 / odds_away - 1 AS m FROM clean
      WHERE odds_home > 0 AND odds_draw > 0 AND odds_away > 0
        AND isfinite(odds_home) AND isfinite(odds_draw) AND isfinite(odds_away))
GROUP BY league, season"""

NORMALIZE_PROBABILITIES = """
SELECT forecast_id,
  CASE WHEN ok THEN p_home / s END AS p_home, CASE WHEN ok THEN p_draw / s END AS p_draw,
  CASE WHEN ok THEN p_away / s END AS p_away, ok AS valid
FROM (SELECT *, p_home + p_draw + p_away AS s, coalesce(p_home + p_draw + p_away > 0, false) AS ok
      FROM fixture_forecasts)"""

_UPCOMING = _FORECAST_CTES.replace(
    "FROM fixture_forecasts)", "FROM fixture_forecasts WHERE match_date >= DATE '2025-08-01')"
)

EXPECTED_POINTS = _with(_UPCOMING) + """,
xp AS (SELECT league, home_team AS team, 3 * p_home + p_draw AS x FROM usable
       UNION ALL SELECT league, away_team, 3 * p_away + p_draw FROM usable),
tot AS (SELECT league, team, round_even(sum(x) * 1000, 0) / 1000 AS exp_points FROM xp GROUP BY league, team)
SELECT league, CAST(row_number() OVER (PARTITION BY league ORDER BY exp_points DESC, team) AS INTEGER) AS rank_exp,
       team, exp_points
FROM tot"""

TOP_EXPECTED_TEAMS = "SELECT * FROM (" + EXPECTED_POINTS + ") WHERE rank_exp <= 5"

LOG_LOSS = _with(_CLEAN_CTES, _FORECAST_CTES, _MATCHED_CTE) + """
SELECT league, season, count(*) AS n_matches,
       avg(-ln(greatest(CASE result WHEN 'H' THEN p_home WHEN 'D' THEN p_draw WHEN 'A' THEN p_away END, 1e-15)))
         AS log_loss
FROM matched GROUP BY league, season"""

ACCURACY = _with(_CLEAN_CTES, _FORECAST_CTES, _MATCHED_CTE) + """
SELECT league, season, count(*) AS n_matches,
       avg(CASE WHEN (CASE WHEN p_away >= p_draw AND p_away >= p_home THEN 'A'
                           WHEN p_draw >= p_home THEN 'D' ELSE 'H' END) = result THEN 1.0 ELSE 0.0 END)
         AS accuracy
FROM matched GROUP BY league, season"""

FORECAST_CALIBRATION_BINS = _with(_CLEAN_CTES, _FORECAST_CTES, _MATCHED_CTE) + """,
stacked AS (SELECT 'H' AS outcome, p_home AS p, result FROM matched
            UNION ALL SELECT 'D', p_draw, result FROM matched
            UNION ALL SELECT 'A', p_away, result FROM matched)
SELECT outcome, CAST(least(floor(p * 10), 9) AS INTEGER) AS bin, count(*) AS n_rows,
       avg(p) AS mean_forecast, avg(CASE WHEN result = outcome THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM stacked GROUP BY outcome, CAST(least(floor(p * 10), 9) AS INTEGER)"""

_HASH = "CAST(('0x' || substr(md5({key}), 1, 8)) AS BIGINT) / 4294967296.0"

_SCENARIO_CTES = _UPCOMING + """,
sims AS (
  SELECT CAST(s.sim_id AS INTEGER) AS sim_id, u.*,
         """ + _HASH.format(key="'42:' || s.sim_id || ':' || u.league || ':' || u.forecast_id") + """ AS u
  FROM usable u, range(20000) s(sim_id)),
outcomes AS (
  SELECT sim_id, forecast_id, league, home_team, away_team,
         CASE WHEN u < p_home THEN 'H' WHEN u < p_home + p_draw THEN 'D' ELSE 'A' END AS outcome
  FROM sims),
pts AS (
  SELECT sim_id, league, home_team AS team,
         CASE outcome WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS p FROM outcomes
  UNION ALL
  SELECT sim_id, league, away_team, CASE outcome WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM outcomes),
standings AS (
  SELECT sim_id, league, team, points,
         CAST(row_number() OVER (PARTITION BY sim_id, league ORDER BY points DESC,
           """ + _HASH.format(key="'42:tie:' || sim_id || ':' || league || ':' || team") + """, team) AS INTEGER) AS rank
  FROM (SELECT sim_id, league, team, CAST(sum(p) AS INTEGER) AS points FROM pts GROUP BY sim_id, league, team))"""

SAMPLE_OUTCOMES = _with(_SCENARIO_CTES) + "SELECT sim_id, forecast_id, outcome FROM outcomes"

SCENARIO_STANDINGS = _with(_SCENARIO_CTES) + "SELECT * FROM standings"

SUMMARIZE_STANDINGS = _with(_SCENARIO_CTES) + """,
nt AS (SELECT league, count(DISTINCT team) AS n_teams FROM standings GROUP BY league),
agg AS (
  SELECT s.league, s.team, avg(points) AS mean_points,
         quantile_cont(points, 0.5) AS median_points, stddev_pop(points) AS std_points,
         avg(rank) AS avg_rank, quantile_cont(rank, 0.05) AS rank_5pct, quantile_cont(rank, 0.95) AS rank_95pct,
         avg(CASE WHEN rank = 1 THEN 1.0 ELSE 0.0 END) AS p_title,
         avg(CASE WHEN rank <= 4 THEN 1.0 ELSE 0.0 END) AS p_top4,
         avg(CASE WHEN rank <= 6 THEN 1.0 ELSE 0.0 END) AS p_top6,
         avg(CASE WHEN rank >= n_teams - 2 THEN 1.0 ELSE 0.0 END) AS p_relegation
  FROM standings s JOIN nt USING (league) GROUP BY s.league, s.team)
SELECT league,
       CAST(row_number() OVER (PARTITION BY league ORDER BY mean_points DESC, team) AS INTEGER) AS rank_mean,
       team,
       round_even(mean_points * 100, 0) / 100 AS mean_points,
       round_even(median_points * 100, 0) / 100 AS median_points,
       round_even(std_points * 100, 0) / 100 AS std_points,
       round_even(avg_rank * 100, 0) / 100 AS avg_rank,
       round_even(rank_5pct * 100, 0) / 100 AS rank_5pct,
       round_even(rank_95pct * 100, 0) / 100 AS rank_95pct,
       round_even(p_title * 100 * 10, 0) / 10 AS p_title,
       round_even(p_top4 * 100 * 10, 0) / 10 AS p_top4,
       round_even(p_top6 * 100 * 10, 0) / 10 AS p_top6,
       round_even(p_relegation * 100 * 10, 0) / 10 AS p_relegation
FROM agg"""

PROJECT_SEASON_TABLE = SUMMARIZE_STANDINGS


_WEEKDAYS = "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday"
_MONTH_CASE = """CASE m
    WHEN 'January' THEN 1 WHEN 'Jan' THEN 1 WHEN 'February' THEN 2 WHEN 'Feb' THEN 2
    WHEN 'March' THEN 3 WHEN 'Mar' THEN 3 WHEN 'April' THEN 4 WHEN 'Apr' THEN 4
    WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'Jun' THEN 6 WHEN 'July' THEN 7 WHEN 'Jul' THEN 7
    WHEN 'August' THEN 8 WHEN 'Aug' THEN 8 WHEN 'September' THEN 9 WHEN 'Sep' THEN 9
    WHEN 'October' THEN 10 WHEN 'Oct' THEN 10 WHEN 'November' THEN 11 WHEN 'Nov' THEN 11
    WHEN 'December' THEN 12 WHEN 'Dec' THEN 12 END"""
_HEADER_RE = "^(?:" + _WEEKDAYS + "), ([A-Za-z]+)\\.? ([0-9]{1,2}),? ([0-9]{4})$"

_SCHEDULE_CTES = """
raw_lines AS (
  SELECT doc_id, league, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS raw
  FROM (SELECT doc_id, league, string_split_regex(body, '\\r\\n|\\n') AS parts FROM schedule_docs)),
lines AS (
  SELECT doc_id, league, CAST(line_no AS INTEGER) AS line_no,
         regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS line
  FROM raw_lines),
kept AS (
  SELECT *, regexp_matches(line, '^(""" + _WEEKDAYS + """)') AND regexp_matches(line, '[0-9]{4}') AS is_header,
         strpos(line, ' vs. ') > 0 AS is_fixture,
         regexp_replace(regexp_replace(line, ' +', ' ', 'g'), '\\bSept\\b', 'Sep', 'g') AS norm
  FROM lines WHERE length(line) > 0 AND NOT starts_with(line, '*')),
parsed AS (
  SELECT *, regexp_extract(norm, '""" + _HEADER_RE + """', 1) AS m,
         regexp_extract(norm, '""" + _HEADER_RE + """', 2) AS d,
         regexp_extract(norm, '""" + _HEADER_RE + """', 3) AS y
  FROM kept WHERE is_header OR is_fixture),
dated AS (
  SELECT *, CASE WHEN is_header THEN {'d': CASE WHEN regexp_matches(norm, '""" + _HEADER_RE + """') AND (""" + _MONTH_CASE + """) IS NOT NULL
         THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(y AS INTEGER), """ + _MONTH_CASE + """, CAST(d AS INTEGER)) AS DATE) END} END AS hdr
  FROM parsed),
carried AS (
  SELECT *, last_value(hdr IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS cur
  FROM dated),
extracted AS (
  SELECT CAST(doc_id AS BIGINT) AS doc_id, line_no, league, cur.d AS match_date,
         regexp_replace(substr(line, 1, strpos(line, ' vs. ') - 1), '^\\s+|\\s+$', '', 'g') AS home_team,
         regexp_replace(regexp_replace(substr(line, strpos(line, ' vs. ') + 5), '\\([^)]*\\)', '', 'g'),
                        '^\\s+|\\s+$', '', 'g') AS away_team
  FROM carried WHERE NOT is_header AND cur IS NOT NULL),
amap AS (SELECT alias, any_value(canonical) AS canonical FROM team_aliases GROUP BY alias),
fixtures AS (
  SELECT e.doc_id, e.line_no, e.league, e.match_date,
         coalesce(h.canonical, e.home_team) AS home_team, coalesce(a.canonical, e.away_team) AS away_team
  FROM extracted e LEFT JOIN amap h ON e.home_team = h.alias LEFT JOIN amap a ON e.away_team = a.alias)"""

EXTRACT_SCHEDULE = _with(_SCHEDULE_CTES) + "SELECT * FROM extracted"

SCHEDULE_TO_FIXTURES = _with(_SCHEDULE_CTES) + "SELECT * FROM fixtures"

AUDIT_SCHEDULE = _with(_SCHEDULE_CTES) + """,
counts AS (SELECT doc_id, league, count(*) AS n_fixtures,
             count(DISTINCT {'d': match_date, 'h': home_team, 'a': away_team}) AS n_distinct,
             count(*) FILTER (WHERE match_date IS NULL) AS n_undated
           FROM fixtures GROUP BY doc_id, league),
teams AS (SELECT doc_id, count(DISTINCT team) AS n_teams FROM (
            SELECT doc_id, home_team AS team FROM fixtures UNION ALL SELECT doc_id, away_team FROM fixtures)
          GROUP BY doc_id)
SELECT doc_id, league, n_fixtures, n_distinct, n_fixtures - n_distinct AS n_repeated, n_undated, n_teams,
       n_teams * (n_teams - 1) AS expected, n_fixtures = n_teams * (n_teams - 1) AS count_ok
FROM counts JOIN teams USING (doc_id)"""

SCHEDULE_ROSTER_CHECK = _with(_SCHEDULE_CTES) + """,
roster AS (SELECT DISTINCT r.league, coalesce(a.canonical, r.team) AS team
           FROM season_rosters r LEFT JOIN amap a ON r.team = a.alias WHERE r.season = 2026),
named AS (SELECT league, home_team AS team FROM fixtures UNION SELECT league, away_team FROM fixtures)
SELECT league, team FROM named
WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.league = named.league AND r.team = named.team)"""

_SCHEDULE_NO_ALIAS_MAP = _SCHEDULE_CTES.replace(
    "amap AS (SELECT alias, any_value(canonical) AS canonical FROM team_aliases GROUP BY alias),\n", ""
)

LATEST_TEAM_STATE = _with(_CLEAN_CTES, _TEAM_ROWS_CTE, _SCHEDULE_NO_ALIAS_MAP) + """,
ppg AS (SELECT league, match_id, is_home,
          avg(CAST(points AS DOUBLE)) OVER (PARTITION BY league, team ORDER BY match_date, match_id
                                            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS p5
        FROM team_rows),
feat AS (SELECT c.* FROM clean c
         JOIN ppg h ON h.league = c.league AND h.match_id = c.match_id AND h.is_home = 1
         JOIN ppg a ON a.league = c.league AND a.match_id = c.match_id AND a.is_home = 0
         WHERE h.p5 IS NOT NULL AND a.p5 IS NOT NULL),
hist AS (SELECT league, home_team AS team, match_date, match_id, 1 AS was_home FROM feat
         UNION ALL SELECT league, away_team, match_date, match_id, 0 FROM feat),
fx AS (SELECT DISTINCT league, match_date, home_team, away_team FROM fixtures WHERE match_date IS NOT NULL),
probes AS (SELECT league, match_date, home_team, away_team, 'home' AS side, home_team AS team FROM fx
           UNION ALL SELECT league, match_date, home_team, away_team, 'away', away_team FROM fx),
ranked_state AS (
  SELECT p.*, h.match_id AS state_match_id, h.match_date AS state_date, CAST(h.was_home AS INTEGER) AS state_was_home,
         row_number() OVER (PARTITION BY p.league, p.match_date, p.home_team, p.away_team, p.side
                            ORDER BY h.match_date DESC NULLS LAST, h.match_id DESC NULLS LAST) AS rn
  FROM probes p LEFT JOIN hist h ON h.league = p.league AND h.team = p.team AND h.match_date < p.match_date)
SELECT league, match_date, home_team, away_team, side, team, state_match_id, state_date, state_was_home
FROM ranked_state WHERE rn = 1"""

# Reference SQL by job name.
# Fixtures per club in the 14 days ending on each fixture, days since its previous one.
FIXTURE_CONGESTION = _with(_SCHEDULE_CTES) + """,
scheduled AS (
  SELECT DISTINCT league, match_date, home_team, away_team FROM fixtures
  WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL),
sides AS (
  SELECT league, match_date, home_team AS team, away_team AS opponent, 'H' AS venue FROM scheduled
  UNION ALL
  SELECT league, match_date, away_team AS team, home_team AS opponent, 'A' AS venue FROM scheduled),
counted AS (
  SELECT *,
    CAST(count(*) OVER (PARTITION BY league, team ORDER BY match_date
                        RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS INTEGER) AS n,
    CAST(match_date - lag(match_date) OVER (PARTITION BY league, team ORDER BY match_date, opponent, venue)
         AS INTEGER) AS rest_days
  FROM sides)
SELECT league, team, match_date, opponent, venue, n AS fixtures_in_window, rest_days, n >= 3 AS congested
FROM counted"""

# Issued forecasts against margin-free prices on played fixtures, ranked by expected return.
MARKET_VS_MODEL_GAP = _with(_CLEAN_CTES, _ODDS_CTE, _FORECAST_CTES) + """,
priced AS (
  SELECT league, match_date, home_team, away_team, season, result, odds_home, odds_draw, odds_away,
         odds_p_home, odds_p_draw, odds_p_away
  FROM implied WHERE odds_p_home IS NOT NULL AND odds_p_draw IS NOT NULL AND odds_p_away IS NOT NULL),
edges AS (
  SELECT u.forecast_id, u.p_home, u.p_draw, u.p_away, p.*,
         u.p_home * p.odds_home - 1.0 AS eh, u.p_draw * p.odds_draw - 1.0 AS ed, u.p_away * p.odds_away - 1.0 AS ea
  FROM usable u JOIN priced p USING (league, match_date, home_team, away_team)),
picked AS (
  SELECT *, greatest(eh, ed, ea) AS best,
         CASE WHEN eh = greatest(eh, ed, ea) THEN 'H' WHEN ed = greatest(eh, ed, ea) THEN 'D' ELSE 'A' END AS pick
  FROM edges)
SELECT league, season, match_date, home_team, away_team, forecast_id, p_home, p_draw, p_away,
       odds_p_home, odds_p_draw, odds_p_away,
       p_home - odds_p_home AS gap_home, p_draw - odds_p_draw AS gap_draw, p_away - odds_p_away AS gap_away,
       pick, best AS expected_return, best > 0 AS value_bet,
       CASE WHEN result IS NULL THEN NULL
            WHEN result = pick THEN (CASE pick WHEN 'H' THEN odds_home WHEN 'D' THEN odds_draw ELSE odds_away END) - 1.0
            ELSE -1.0 END AS bet_return,
       CAST(row_number() OVER (PARTITION BY league, season
                               ORDER BY best DESC, match_date, home_team, away_team) AS INTEGER) AS value_rank
FROM picked"""

_PRICE_CTES = """
amap AS (SELECT alias, any_value(canonical) AS canonical FROM team_aliases GROUP BY alias),
quotes AS (
  SELECT q.quote_id, q.quoted_at, q.league, q.match_date, coalesce(ah.canonical, q.home_team) AS home_team,
         coalesce(aa.canonical, q.away_team) AS away_team, q.bookmaker, q.odds_home, q.odds_draw, q.odds_away
  FROM fixture_odds q
  LEFT JOIN amap ah ON q.home_team = ah.alias
  LEFT JOIN amap aa ON q.away_team = aa.alias
  WHERE epoch_us(q.quoted_at) < epoch_us(CAST(q.match_date AS TIMESTAMP))),
current AS (
  SELECT * FROM quotes
  QUALIFY row_number() OVER (PARTITION BY league, match_date, home_team, away_team, bookmaker
                             ORDER BY quoted_at DESC, quote_id DESC) = 1),
offers AS (
  SELECT league, match_date, home_team, away_team, bookmaker, unnest(['H', 'D', 'A']) AS outcome,
         unnest([odds_home, odds_draw, odds_away]) AS price
  FROM current),
prices AS (
  SELECT league, match_date, home_team, away_team, outcome, max(price) AS price,
         arg_min(bookmaker, (-price, bookmaker)) AS bookmaker, count(*) AS n_bookmakers
  FROM offers
  WHERE price > 1 AND isfinite(price)
  GROUP BY league, match_date, home_team, away_team, outcome)"""

LIVE_BEST_PRICES = _with(_PRICE_CTES) + "SELECT * FROM prices"

RANK_VALUE_BETS = _with(_PRICE_CTES, _UPCOMING) + """,
chances AS (
  SELECT league, match_date, home_team, away_team, unnest(['H', 'D', 'A']) AS outcome,
         unnest([p_home, p_draw, p_away]) AS probability
  FROM usable),
bets AS (
  SELECT league, match_date, home_team, away_team, outcome, bookmaker, price, probability,
         round_even((probability * price - 1) * 1000000, 0) / 1000000 AS expected_return
  FROM prices JOIN chances USING (league, match_date, home_team, away_team, outcome))
SELECT *, CAST(row_number() OVER (PARTITION BY league ORDER BY expected_return DESC, match_date, home_team, away_team,
                                  outcome) AS INTEGER) AS rank
FROM bets WHERE expected_return > 0"""

PROPOSE_ALIASES = """
WITH used AS (
  SELECT league, home_team AS name FROM match_results WHERE home_team IS NOT NULL
  UNION ALL SELECT league, away_team FROM match_results WHERE away_team IS NOT NULL),
unknown AS (
  SELECT league, name AS spelling, count(*) AS n_rows FROM used
  WHERE name NOT IN (SELECT alias FROM team_aliases UNION SELECT canonical FROM team_aliases)
  GROUP BY league, name),
candidates AS (
  SELECT league, canonical FROM used JOIN team_aliases ON name = alias
  UNION SELECT league, name FROM used WHERE name IN (SELECT canonical FROM team_aliases)),
both_names AS (
  SELECT league, spelling AS name FROM unknown UNION SELECT league, canonical FROM candidates),
plain AS (
  SELECT league, name, regexp_replace(regexp_replace(
           trim(regexp_replace(lower(name), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')), '^fc ', ''), ' fc$', '') AS own
  FROM both_names),
pairs AS (
  SELECT u.league, u.spelling, c.canonical, levenshtein(a.own, b.own) AS distance
  FROM unknown u JOIN candidates c USING (league)
  JOIN plain a ON a.league = u.league AND a.name = u.spelling
  JOIN plain b ON b.league = c.league AND b.name = c.canonical),
nearest AS (
  SELECT league, spelling, distance, min(canonical) AS canonical, count(*) AS n FROM pairs
  WHERE distance <= 5
  GROUP BY league, spelling, distance
  QUALIFY row_number() OVER (PARTITION BY league, spelling ORDER BY distance) = 1)
SELECT league, spelling, CASE WHEN n = 1 THEN canonical END AS canonical, CAST(distance AS INTEGER) AS distance, n_rows
FROM unknown LEFT JOIN nearest USING (league, spelling)"""

REFERENCE_SQL = {
    "rank_value_bets": RANK_VALUE_BETS,
    "market_vs_model_gap": MARKET_VS_MODEL_GAP,
    "normalize_probabilities": NORMALIZE_PROBABILITIES,
    "expected_points": EXPECTED_POINTS,
    "top_expected_teams": TOP_EXPECTED_TEAMS,
    "log_loss": LOG_LOSS,
    "accuracy": ACCURACY,
    "forecast_calibration_bins": FORECAST_CALIBRATION_BINS,
    "sample_outcomes": SAMPLE_OUTCOMES,
    "scenario_standings": SCENARIO_STANDINGS,
    "summarize_standings": SUMMARIZE_STANDINGS,
    "project_season_table": PROJECT_SEASON_TABLE,
}
