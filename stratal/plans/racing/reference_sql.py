"""Reference SQL (DuckDB dialect) for the racing jobs, used to test them.

Each constant states, in plain SQL over the landed tables (registered as
views under their table names), what the job of the same name returns.
The queries are written independently of the Spark code: window ranking
instead of aggregation for deduplication, joins and filters spelled out.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Shared prefixes: the gold rows, and results deduplicated by resultId.
GOLD_ROWS = (_SQL_DIR / "gold_rows.sql").read_text()
UNIQUE_RESULTS = (_SQL_DIR / "unique_results.sql").read_text()
# Lap times without exact repeats.
DISTINCT_LAPS = "WITH laps AS (SELECT DISTINCT * FROM lap_times)\n"


def _nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


GOLD_RACE_RESULTS = GOLD_ROWS + "SELECT * FROM gold"

TOP_RACE_WINNERS = GOLD_ROWS + """
SELECT driver_forename, driver_surname, count(*) AS wins,
       driver_forename || ' ' || driver_surname AS driver_name
FROM gold WHERE race_position = '1'
GROUP BY driver_forename, driver_surname
ORDER BY wins DESC, driver_forename, driver_surname
LIMIT 5
"""

TOP_QUALIFIERS = GOLD_ROWS + """
SELECT driver_forename, driver_surname, count(*) AS qualifying_wins,
       driver_forename || ' ' || driver_surname AS driver_name
FROM gold WHERE qualifying_position = '1'
GROUP BY driver_forename, driver_surname
ORDER BY qualifying_wins DESC, driver_forename, driver_surname
LIMIT 5
"""

CONSTRUCTOR_WIN_RATE = GOLD_ROWS + """
, per_constructor AS (
  SELECT constructor_name,
         count(DISTINCT year(TRY_CAST(date AS DATE))) AS seasons_raced,
         count(*) FILTER (WHERE race_position = '1') AS wins
  FROM gold GROUP BY constructor_name
)
SELECT constructor_name, seasons_raced, wins,
       CASE WHEN seasons_raced = 0 THEN NULL ELSE wins / seasons_raced END AS win_rate
FROM per_constructor
ORDER BY win_rate DESC NULLS LAST, constructor_name
LIMIT 5
"""

CIRCUIT_DNF_RATE = GOLD_ROWS + """
, per_circuit AS (
  SELECT circuit_name, count(*) AS total_races,
         count(*) FILTER (WHERE race_position = 'DNF') AS dnfs
  FROM gold GROUP BY circuit_name
)
SELECT circuit_name, total_races, dnfs, dnfs / total_races AS dnf_rate
FROM per_circuit
ORDER BY dnf_rate DESC, circuit_name
LIMIT 5
"""

_PROFILE = GOLD_ROWS + """
, wins AS (
  SELECT driver_nationality, count(*) FILTER (WHERE race_position = '1') AS wins
  FROM gold GROUP BY driver_nationality
), members AS (
  SELECT driver_nationality, count(DISTINCT driver_forename || driver_surname) AS driver_count
  FROM gold GROUP BY driver_nationality
), profile AS (
  SELECT w.driver_nationality, w.wins, m.driver_count, w.wins / m.driver_count AS wins_per_driver
  FROM wins w FULL OUTER JOIN members m ON w.driver_nationality = m.driver_nationality
  WHERE m.driver_count > 0
)
"""

NATIONALITY_STATS = _PROFILE + """
SELECT driver_nationality, wins, driver_count, wins_per_driver
FROM profile ORDER BY wins DESC, driver_nationality
"""

NATIONALITY_TREND = _PROFILE + f"""
, fit AS (
  SELECT {_nan_null('regr_slope(wins, driver_count)')} AS slope,
         {_nan_null('regr_intercept(wins, driver_count)')} AS intercept
  FROM profile
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY wins DESC, driver_nationality) AS _pos FROM profile
)
SELECT driver_nationality, wins, driver_count, wins_per_driver,
       CASE WHEN fit.intercept IS NULL THEN NULL ELSE fit.slope END AS slope,
       CASE WHEN fit.slope IS NULL THEN NULL ELSE fit.intercept END AS intercept,
       fit.slope * driver_count + fit.intercept AS fitted_wins,
       _pos <= 5 AS is_top
FROM ranked, fit
ORDER BY wins DESC, driver_nationality
"""

WINS_PER_DRIVER = _PROFILE + """
, leaders AS (
  SELECT * FROM profile WHERE wins > 0 ORDER BY wins DESC, driver_nationality LIMIT 10
)
SELECT driver_nationality, wins, driver_count AS total_drivers, wins_per_driver
FROM leaders ORDER BY wins_per_driver DESC, driver_nationality
"""

CHECK_NULLS = GOLD_ROWS + """
SELECT 'race_results_by_date' AS table_name, 'no_nulls' AS check_name, subject,
       CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (
  SELECT 'date' AS subject, count(*) FILTER (WHERE date IS NULL) AS violations FROM gold
  UNION ALL SELECT 'race_name', count(*) FILTER (WHERE race_name IS NULL) FROM gold
  UNION ALL SELECT 'circuit_name', count(*) FILTER (WHERE circuit_name IS NULL) FROM gold
  UNION ALL SELECT 'circuit_location', count(*) FILTER (WHERE circuit_location IS NULL) FROM gold
  UNION ALL SELECT 'circuit_country', count(*) FILTER (WHERE circuit_country IS NULL) FROM gold
  UNION ALL SELECT 'driver_forename', count(*) FILTER (WHERE driver_forename IS NULL) FROM gold
  UNION ALL SELECT 'driver_surname', count(*) FILTER (WHERE driver_surname IS NULL) FROM gold
  UNION ALL SELECT 'driver_nationality', count(*) FILTER (WHERE driver_nationality IS NULL) FROM gold
  UNION ALL SELECT 'constructor_name', count(*) FILTER (WHERE constructor_name IS NULL) FROM gold
  UNION ALL SELECT 'constructor_nationality', count(*) FILTER (WHERE constructor_nationality IS NULL) FROM gold
  UNION ALL SELECT 'race_position', count(*) FILTER (WHERE race_position IS NULL) FROM gold
  UNION ALL SELECT 'qualifying_position', count(*) FILTER (WHERE qualifying_position IS NULL) FROM gold
)
"""

# Registered keys of the landed tables, in the order the checks report them.
_KEYS = [
    ("circuits", ["circuitId"]), ("constructors", ["constructorId"]), ("drivers", ["driverId"]),
    ("lap_times", ["raceId", "driverId", "lap"]), ("pit_stops", ["raceId", "driverId", "stop", "lap"]),
    ("qualifying", ["qualifyId"]), ("races", ["raceId"]), ("results", ["resultId"]),
    ("seasons", ["year"]), ("sprint_results", ["resultId"]), ("status", ["statusId"]),
]

CHECK_UNIQUE_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'unique_key' AS check_name, '{','.join(k)}' AS subject, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS BIGINT) AS violations, "
    f"(SELECT count(*) FROM {t}) = (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS passed"
    for t, k in _KEYS)

CHECK_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(n AS BIGINT) AS rows, CAST(n - d AS BIGINT) AS repeated_rows, "
    f"CAST(c AS BIGINT) AS conflicting_keys, n - d = 0 AND c = 0 AS passed FROM ("
    f"SELECT (SELECT count(*) FROM {t}) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS d, "
    f"(SELECT count(*) FROM (SELECT {', '.join(k)} FROM (SELECT DISTINCT * FROM {t}) "
    f"GROUP BY {', '.join(k)} HAVING count(*) > 1)) AS c)"
    for t, k in _KEYS)

_RELATIONS = [
    ("results", "raceId", "races", "raceId"), ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"), ("results", "statusId", "status", "statusId"),
    ("sprint_results", "raceId", "races", "raceId"), ("sprint_results", "driverId", "drivers", "driverId"),
    ("sprint_results", "constructorId", "constructors", "constructorId"),
    ("sprint_results", "statusId", "status", "statusId"),
    ("qualifying", "raceId", "races", "raceId"), ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("lap_times", "raceId", "races", "raceId"), ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "raceId", "races", "raceId"), ("pit_stops", "driverId", "drivers", "driverId"),
    ("races", "circuitId", "circuits", "circuitId"),
]

CHECK_ORPHANS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, 'reference' AS check_name, '{col}->{p}' AS subject, "
    f"CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (SELECT count(*) AS v FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))"
    for c, col, p, pc in _RELATIONS)

FILL_MISSING = """
SELECT COALESCE(CAST(driverId AS VARCHAR), 'Unknown') AS driverId,
       COALESCE(driverRef, 'Unknown') AS driverRef, COALESCE(number, 'Unknown') AS number,
       COALESCE(code, 'Unknown') AS code, COALESCE(forename, 'Unknown') AS forename,
       COALESCE(surname, 'Unknown') AS surname, COALESCE(strftime(dob, '%Y-%m-%d'), 'Unknown') AS dob,
       COALESCE(nationality, 'Unknown') AS nationality, COALESCE(url, 'Unknown') AS url
FROM drivers
"""

RECODE_SENTINELS = """
SELECT COALESCE(CAST(resultId AS VARCHAR), 'Unknown') AS resultId,
       COALESCE(CAST(raceId AS VARCHAR), 'Unknown') AS raceId,
       COALESCE(CAST(driverId AS VARCHAR), 'Unknown') AS driverId,
       CASE WHEN position IS NULL OR position = '\\N' THEN 'DNF' ELSE position END AS position,
       COALESCE(positionText, 'Unknown') AS positionText
FROM results
"""

NORMALIZE_COLUMNS = """
SELECT raceId AS raceid, year, round, circuitId AS circuitid, name, date, time, url FROM races
"""

DEDUPE_BY_KEY = UNIQUE_RESULTS + "SELECT * FROM unique_results"

ENRICH_REQUIRED = """
SELECT r.resultId, r.position, d.forename, d.surname, d.nationality AS driver_nationality,
       c.name AS constructor_name, c.nationality AS constructor_nationality,
       ra.name AS race_name, ra.date, ci.name AS circuit_name, ci.country
FROM results r
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors c ON r.constructorId = c.constructorId
JOIN races ra ON r.raceId = ra.raceId
JOIN circuits ci ON ra.circuitId = ci.circuitId
"""

ENRICH_OPTIONAL = """
SELECT r.resultId, r.raceId, r.driverId,
       CASE WHEN q.qualifyId IS NULL THEN 'Unknown'
            WHEN q.position IS NULL THEN 'DNF'
            ELSE CAST(q.position AS VARCHAR) END AS qualifying_position
FROM results r LEFT JOIN qualifying q ON r.raceId = q.raceId AND r.driverId = q.driverId
"""

SEASON_DRIVER_STANDINGS = UNIQUE_RESULTS + """
, totals AS (
  SELECT ra.year, r.driverId, sum(r.points) AS points,
         count(*) FILTER (WHERE r.position = '1') AS wins
  FROM unique_results r JOIN races ra ON r.raceId = ra.raceId
  GROUP BY ra.year, r.driverId
)
SELECT year, driverId, points, wins,
       CAST(rank() OVER (PARTITION BY year ORDER BY points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM totals
"""

SEASON_CONSTRUCTOR_STANDINGS = UNIQUE_RESULTS + """
, totals AS (
  SELECT ra.year, r.constructorId, sum(r.points) AS points,
         count(*) FILTER (WHERE r.position = '1') AS wins
  FROM unique_results r JOIN races ra ON r.raceId = ra.raceId
  GROUP BY ra.year, r.constructorId
)
SELECT year, constructorId, points, wins,
       CAST(rank() OVER (PARTITION BY year ORDER BY points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM totals
"""

SEASON_WINNERS = UNIQUE_RESULTS + """
, wins AS (
  SELECT ra.year, r.driverId, count(*) FILTER (WHERE r.position = '1') AS wins
  FROM unique_results r JOIN races ra ON r.raceId = ra.raceId
  GROUP BY ra.year, r.driverId
)
SELECT w.year, w.driverId, d.forename, d.surname, w.wins
FROM wins w LEFT JOIN drivers d ON w.driverId = d.driverId
WHERE w.wins = (SELECT max(wins) FROM wins w2 WHERE w2.year = w.year)
"""

DRIVER_POINTS_PROGRESSION = UNIQUE_RESULTS + """
, rows AS (
  SELECT ra.year, r.raceId, ra.round, r.driverId, r.points
  FROM unique_results r JOIN races ra ON r.raceId = ra.raceId
)
SELECT a.year, a.raceId, a.round, a.driverId, a.points,
       (SELECT sum(b.points) FROM rows b
        WHERE b.driverId = a.driverId AND b.year = a.year
          AND (b.round < a.round OR (b.round = a.round AND b.raceId <= a.raceId))) AS points_to_date
FROM rows a
"""

DRIVER_CAREER_SUMMARY = UNIQUE_RESULTS + """
, totals AS (
  SELECT r.driverId, count(*) AS starts,
         count(*) FILTER (WHERE r.position = '1') AS wins,
         count(*) FILTER (WHERE r.position IN ('1', '2', '3')) AS podiums,
         sum(r.points) AS points, min(ra.year) AS first_season, max(ra.year) AS last_season
  FROM unique_results r LEFT JOIN races ra ON r.raceId = ra.raceId
  GROUP BY r.driverId
)
SELECT d.driverId, COALESCE(t.starts, 0) AS starts, COALESCE(t.wins, 0) AS wins,
       COALESCE(t.podiums, 0) AS podiums, CAST(COALESCE(t.points, 0.0) AS DOUBLE) AS points,
       t.first_season, t.last_season
FROM drivers d LEFT JOIN totals t ON d.driverId = t.driverId
"""

GRID_TO_FINISH_GAIN = UNIQUE_RESULTS + """
SELECT driverId, count(*) AS starts, avg(grid - positionOrder) AS mean_gain,
       CAST(max(grid - positionOrder) AS INTEGER) AS best_gain,
       count(*) FILTER (WHERE regexp_full_match(position, '[0-9]+')) AS finishes
FROM unique_results WHERE grid > 0 GROUP BY driverId
"""

_FINISHED = "regexp_full_match(s.status, '(Finished|\\+[0-9]+ Laps?)')"

RETIREMENT_REASONS = UNIQUE_RESULTS + f"""
, retired AS (
  SELECT CAST(ra.year - ra.year % 10 AS INTEGER) AS decade, s.status
  FROM unique_results r JOIN races ra ON r.raceId = ra.raceId JOIN status s ON r.statusId = s.statusId
  WHERE NOT {_FINISHED}
), counts AS (SELECT decade, status, count(*) AS retirements FROM retired GROUP BY decade, status)
SELECT decade, status, retirements, retirements / sum(retirements) OVER (PARTITION BY decade) AS share
FROM counts
"""

CONSTRUCTOR_RELIABILITY = UNIQUE_RESULTS + f"""
SELECT ra.year, r.constructorId, count(*) AS entries,
       count(*) FILTER (WHERE {_FINISHED}) AS finishes,
       count(*) FILTER (WHERE {_FINISHED}) / count(*) AS finish_rate
FROM unique_results r JOIN races ra ON r.raceId = ra.raceId JOIN status s ON r.statusId = s.statusId
GROUP BY ra.year, r.constructorId
"""

CIRCUIT_USAGE_BY_DECADE = """
SELECT CAST(r.year - r.year % 10 AS INTEGER) AS decade, r.circuitId, c.name AS circuit_name, c.country,
       count(*) AS races
FROM races r LEFT JOIN circuits c ON r.circuitId = c.circuitId
WHERE r.year IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

QUALIFYING_VS_RACE = UNIQUE_RESULTS + f"""
, pairs AS (
  SELECT ra.year, q.position AS q_pos, r.positionOrder, r.position AS r_pos
  FROM qualifying q JOIN unique_results r ON q.raceId = r.raceId AND q.driverId = r.driverId
  JOIN races ra ON r.raceId = ra.raceId
  WHERE q.position IS NOT NULL
)
SELECT year, count(*) AS pairs,
       CASE WHEN count(*) < 2 THEN NULL ELSE {_nan_null('corr(positionOrder, q_pos)')} END AS r,
       count(*) FILTER (WHERE q_pos = 1) AS poles,
       count(*) FILTER (WHERE q_pos = 1 AND r_pos = '1') AS pole_wins
FROM pairs GROUP BY year
"""

QUALIFYING_DUPLICATES_EFFECT = UNIQUE_RESULTS + """
, q AS (SELECT DISTINCT ON (qualifyId) * FROM qualifying),
repeated AS (SELECT raceId, driverId, count(*) AS qualifying_rows FROM q GROUP BY raceId, driverId HAVING count(*) >= 2)
SELECT r.resultId, r.raceId, r.driverId, p.qualifying_rows
FROM unique_results r JOIN repeated p ON r.raceId = p.raceId AND r.driverId = p.driverId
"""

PIT_STOP_SUMMARY = """
SELECT raceId, count(*) AS stops, count(DISTINCT driverId) AS cars, avg(milliseconds) AS mean_ms,
       min(milliseconds) AS fastest_ms, max(milliseconds) AS longest_ms
FROM pit_stops GROUP BY raceId
"""

LAP_TIME_SUMMARY = DISTINCT_LAPS + """
SELECT raceId, driverId, count(*) AS laps, min(milliseconds) AS fastest_ms, avg(milliseconds) AS mean_ms,
       CAST(quantile_cont(milliseconds, 0.5) AS DOUBLE) AS median_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM laps GROUP BY raceId, driverId
"""

FASTEST_LAP_PER_RACE = DISTINCT_LAPS + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY milliseconds, driverId, lap) AS _rn
  FROM laps WHERE milliseconds IS NOT NULL
)
SELECT r.raceId, r.driverId, r.lap, r.milliseconds, r.time AS lap_time, d.forename, d.surname
FROM ranked r LEFT JOIN drivers d ON r.driverId = d.driverId
WHERE r._rn = 1
"""

CIRCUIT_LAP_RECORDS = """
WITH ranked AS (
  SELECT ra.circuitId, l.milliseconds, l.raceId, l.driverId, l.lap, ra.year,
         row_number() OVER (PARTITION BY ra.circuitId ORDER BY l.milliseconds, l.raceId, l.driverId, l.lap) AS _rn
  FROM lap_times l JOIN races ra ON l.raceId = ra.raceId
  WHERE l.milliseconds IS NOT NULL
)
SELECT r.circuitId, c.name AS circuit_name, r.milliseconds AS record_ms, r.raceId, r.driverId, r.lap, r.year
FROM ranked r LEFT JOIN circuits c ON r.circuitId = c.circuitId
WHERE r._rn = 1
"""

OVERTAKES_PER_RACE = DISTINCT_LAPS + """
, gains AS (
  SELECT a.raceId, a.driverId, greatest(b.position - a.position, 0) AS gain
  FROM laps a JOIN laps b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap - 1
  WHERE a.position IS NOT NULL AND b.position IS NOT NULL
)
SELECT r.raceId, CAST(COALESCE(sum(g.gain), 0) AS BIGINT) AS places_gained,
       count(DISTINCT CASE WHEN g.gain > 0 THEN g.driverId END) AS drivers_gaining
FROM (SELECT DISTINCT raceId FROM laps) r LEFT JOIN gains g ON r.raceId = g.raceId
GROUP BY r.raceId
"""

LAPS_LED = DISTINCT_LAPS + """
SELECT raceId, driverId, count(*) AS laps_led, CAST(min(lap) AS INTEGER) AS first_lap_led
FROM laps WHERE position = 1 GROUP BY raceId, driverId
"""

GAP_TO_LEADER = DISTINCT_LAPS + """
, elapsed AS (
  SELECT raceId, driverId, lap,
         CAST(sum(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS BIGINT) AS elapsed_ms
  FROM laps
)
SELECT raceId, driverId, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM elapsed
"""

LAP_TIME_OUTLIERS = DISTINCT_LAPS + """
, med AS (SELECT raceId, driverId, quantile_cont(milliseconds, 0.5) AS m FROM laps GROUP BY raceId, driverId)
SELECT l.raceId, l.driverId, l.lap, l.milliseconds, l.milliseconds / med.m AS ratio
FROM laps l JOIN med ON l.raceId = med.raceId AND l.driverId = med.driverId
WHERE l.milliseconds > 1.5 * med.m
"""

LAP_TIME_CONSISTENCY = DISTINCT_LAPS + """
SELECT raceId, driverId, count(*) AS laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms, stddev_samp(milliseconds) / avg(milliseconds) AS cv
FROM laps WHERE lap > 1 GROUP BY raceId, driverId HAVING count(*) >= 2
"""

QUALIFYING_BEST_TIMES = """
WITH parsed AS (
  SELECT qualifyId, raceId, driverId,
         least(
           CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}\\.[0-9]{3}')
                THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END,
           CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}\\.[0-9]{3}')
                THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END,
           CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}\\.[0-9]{3}')
                THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END
         ) AS best_ms
  FROM qualifying
)
SELECT qualifyId, raceId, driverId, best_ms,
       best_ms - min(best_ms) OVER (PARTITION BY raceId) AS gap_to_pole_ms
FROM parsed
"""

FINISH_FROM_GRID_FIT = UNIQUE_RESULTS + f"""
, rows AS (
  SELECT ra.year, CAST(r.grid AS DOUBLE) AS x, CAST(r.positionOrder AS DOUBLE) AS y
  FROM unique_results r JOIN races ra ON r.raceId = ra.raceId WHERE r.grid > 0
), fit AS (
  SELECT count(*) AS train_rows, {_nan_null('regr_intercept(y, x)')} AS intercept,
         {_nan_null('regr_slope(y, x)')} AS slope, avg(y) AS mean_y
  FROM rows WHERE year <= 2014
)
SELECT fit.train_rows, (SELECT count(*) FROM rows WHERE year > 2014) AS test_rows, fit.intercept, fit.slope,
       (SELECT sqrt(avg(power(y - (fit.intercept + fit.slope * x), 2))) FROM rows WHERE year > 2014) AS test_rmse,
       (SELECT sqrt(avg(power(y - fit.mean_y, 2))) FROM rows WHERE year > 2014) AS baseline_rmse
FROM fit
"""

_TIME_MS = """
CASE
  WHEN regexp_full_match(time, '[0-9]+:[0-9]{2}:[0-9]{2}\\.[0-9]{3}') THEN
    CAST(split_part(time, ':', 1) AS BIGINT) * 3600000 + CAST(split_part(time, ':', 2) AS BIGINT) * 60000
    + CAST(replace(split_part(time, ':', 3), '.', '') AS BIGINT)
  WHEN regexp_full_match(time, '\\+[0-9]+:[0-9]{2}\\.[0-9]{3}') THEN
    CAST(substr(split_part(time, ':', 1), 2) AS BIGINT) * 60000
    + CAST(replace(split_part(time, ':', 2), '.', '') AS BIGINT)
  WHEN regexp_full_match(time, '\\+[0-9]+\\.[0-9]{3}') THEN CAST(replace(substr(time, 2), '.', '') AS BIGINT)
END"""

RACE_TIME_PARSE = UNIQUE_RESULTS + f"""
, parsed AS (
  SELECT resultId, raceId, NOT starts_with(time, '+') AS is_winner, {_TIME_MS} AS time_ms,
         TRY_CAST(milliseconds AS BIGINT) AS total_ms
  FROM unique_results WHERE time <> '\\N'
), winners AS (
  SELECT raceId, min(total_ms) AS winner_ms FROM parsed WHERE is_winner AND time_ms IS NOT NULL GROUP BY raceId
)
SELECT p.resultId, p.raceId, p.is_winner, p.time_ms, p.total_ms,
       COALESCE(CASE WHEN p.is_winner THEN p.total_ms = p.time_ms
                     ELSE p.total_ms - w.winner_ms = p.time_ms END, false) AS consistent
FROM parsed p LEFT JOIN winners w ON p.raceId = w.raceId
"""

STINT_LENGTHS = UNIQUE_RESULTS + """
, cars AS (SELECT raceId, driverId, max(laps) AS total FROM unique_results GROUP BY raceId, driverId),
pits AS (
  SELECT DISTINCT p.raceId, p.driverId, p.lap FROM pit_stops p
  JOIN cars c ON p.raceId = c.raceId AND p.driverId = c.driverId WHERE p.lap IS NOT NULL
),
inner_stints AS (
  SELECT raceId, driverId,
         CAST(row_number() OVER (PARTITION BY raceId, driverId ORDER BY lap) AS INTEGER) AS stint,
         CAST(COALESCE(lag(lap) OVER (PARTITION BY raceId, driverId ORDER BY lap) + 1, 1) AS INTEGER) AS start_lap,
         CAST(lap AS INTEGER) AS end_lap
  FROM pits
),
last_pit AS (SELECT raceId, driverId, max(lap) AS last_lap, count(*) AS n FROM pits GROUP BY raceId, driverId),
final_stints AS (
  SELECT c.raceId, c.driverId, CAST(COALESCE(l.n, 0) + 1 AS INTEGER) AS stint,
         CAST(COALESCE(l.last_lap, 0) + 1 AS INTEGER) AS start_lap, CAST(c.total AS INTEGER) AS end_lap
  FROM cars c LEFT JOIN last_pit l ON c.raceId = l.raceId AND c.driverId = l.driverId
  WHERE c.total >= COALESCE(l.last_lap, 0) + 1
)
SELECT raceId, driverId, stint, start_lap, end_lap, CAST(end_lap - start_lap + 1 AS INTEGER) AS laps
FROM (SELECT * FROM inner_stints UNION ALL SELECT * FROM final_stints)
"""


def _two_dedupes() -> str:
    sprint = UNIQUE_RESULTS.replace("unique_results", "unique_sprints").replace("FROM results", "FROM sprint_results")
    sprint = sprint.replace(", rank ASC NULLS LAST", "").replace(", fastestLapSpeed ASC NULLS LAST", "")
    return UNIQUE_RESULTS + ", " + sprint.split("WITH ", 1)[1]


SPRINT_WEEKEND_SUMMARY = _two_dedupes() + """
SELECT s.raceId, s.driverId, s.positionOrder AS sprint_order, r.positionOrder AS race_order,
       s.points AS sprint_points, r.points AS race_points, s.points + r.points AS total_points
FROM unique_sprints s JOIN unique_results r ON s.raceId = r.raceId AND s.driverId = r.driverId
"""


def all_queries() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    names = [
        "gold_race_results", "top_race_winners", "top_qualifiers", "constructor_win_rate",
        "circuit_dnf_rate", "nationality_stats", "nationality_trend", "wins_per_driver", "check_nulls",
        "check_unique_keys", "check_duplicate_rows", "check_orphans", "fill_missing", "recode_sentinels",
        "normalize_columns", "dedupe_by_key", "enrich_required", "enrich_optional",
        "season_driver_standings", "season_constructor_standings", "season_winners",
        "driver_points_progression", "driver_career_summary", "grid_to_finish_gain",
        "retirement_reasons", "constructor_reliability", "circuit_usage_by_decade",
        "qualifying_vs_race", "sprint_weekend_summary", "qualifying_duplicates_effect",
        "pit_stop_summary", "lap_time_summary", "fastest_lap_per_race", "circuit_lap_records",
        "overtakes_per_race", "laps_led", "gap_to_leader", "lap_time_outliers", "lap_time_consistency",
        "qualifying_best_times", "finish_from_grid_fit", "race_time_parse", "stint_lengths",
        "teammate_components", "constructor_nationality_stats",
    ]
    return {n: globals()[n.upper()] for n in names}


# ---------------------------------------------------------------- layers and profiles

# Column lists of the landed tables, in stored order.
_COLUMNS = {
    "circuits": ["circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"],
    "constructors": ["constructorId", "constructorRef", "name", "nationality", "url"],
    "drivers": ["driverId", "driverRef", "number", "code", "forename", "surname", "dob", "nationality", "url"],
    "lap_times": ["raceId", "driverId", "lap", "position", "time", "milliseconds"],
    "pit_stops": ["raceId", "driverId", "stop", "lap", "time", "duration", "milliseconds"],
    "qualifying": ["qualifyId", "raceId", "driverId", "constructorId", "number", "position", "q1", "q2", "q3"],
    "races": ["raceId", "year", "round", "circuitId", "name", "date", "time", "url"],
    "results": ["resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionText",
                "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank",
                "fastestLapTime", "fastestLapSpeed", "statusId"],
    "seasons": ["year", "url"],
    "sprint_results": ["resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
                       "positionText", "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap",
                       "fastestLapTime", "statusId"],
    "status": ["statusId", "status"],
}
_TEXT = {"drivers": {"driverRef", "number", "code", "forename", "surname", "nationality", "url"},
         "circuits": {"circuitRef", "name", "location", "country", "url"},
         "constructors": {"constructorRef", "name", "nationality", "url"},
         "lap_times": {"time"}, "pit_stops": {"time", "duration"}, "qualifying": {"q1", "q2", "q3"},
         "races": {"name", "time", "url"},
         "results": {"number", "position", "positionText", "time", "milliseconds", "fastestLap", "rank",
                     "fastestLapTime", "fastestLapSpeed"},
         "seasons": {"url"},
         "sprint_results": {"number", "position", "positionText", "time", "milliseconds", "fastestLap",
                            "fastestLapTime"},
         "status": {"status"}}


def _filled_key(c: str) -> str:
    return f"COALESCE(CAST({c} AS VARCHAR), 'Unknown')"


def _distinct_filled_keys(t: str, keys: list[str]) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(_filled_key(k) for k in keys)} FROM {t}))"


SILVER_REFRESH = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({_distinct_filled_keys(t, k)} AS BIGINT) AS rows, "
    f"CAST({len(_COLUMNS[t]) + 2} AS INTEGER) AS columns"
    for t, k in _KEYS)

BRONZE_PROMOTE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, CAST({len(_COLUMNS[t])} AS INTEGER) AS columns"
    for t, _ in _KEYS)

CHECK_PLACEHOLDER_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'placeholder_key' AS check_name, '{c.lower()}' AS subject, "
    f"CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (SELECT count(*) AS v FROM "
    f"(SELECT DISTINCT {', '.join(_filled_key(k) + f' AS k{i}' for i, k in enumerate(keys))} FROM {t}) "
    f"WHERE k{keys.index(c)} = 'Unknown')"
    for t, keys in _KEYS for c in keys)

PROFILE_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE {c} = '\\N')" if c in _TEXT[t] else "CAST(0 AS BIGINT)")
    + f" AS na_tokens, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, _ in _KEYS for c in _COLUMNS[t])

TABLE_OVERWRITE = "SELECT * FROM pit_stops"

RAW_APPEND = "SELECT * FROM lap_times UNION ALL SELECT * FROM lap_times"

GOLD_BY_SEASON = GOLD_ROWS + """
SELECT TRY_CAST(substr(date, 1, 4) AS INTEGER) AS season, count(*) AS rows,
       count(*) FILTER (WHERE race_position = '1') AS wins
FROM gold GROUP BY 1
"""

GOLD_REPORTS_REFRESH = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql})) AS rows"
    for name, sql in [("circuit_dnf_rate", CIRCUIT_DNF_RATE), ("constructor_win_rate", CONSTRUCTOR_WIN_RATE),
                      ("nationality_correlation", "SELECT 1"), ("nationality_trend", NATIONALITY_TREND),
                      ("top_qualifiers", TOP_QUALIFIERS), ("top_race_winners", TOP_RACE_WINNERS),
                      ("wins_per_driver", WINS_PER_DRIVER)])

_GOLD_COLUMNS = ["date", "race_name", "circuit_name", "circuit_location", "circuit_country", "driver_forename",
                 "driver_surname", "driver_nationality", "constructor_name", "constructor_nationality",
                 "race_position", "qualifying_position"]

# Every check of a correct build reports 0 violations, except placeholder keys, which count NULL keys.
AUDIT_GOLD = "\nUNION ALL\n".join(
    ["SELECT 'race_results_by_date' AS table_name, 'exists' AS check_name, '' AS subject, "
     "CAST(0 AS BIGINT) AS violations, true AS passed"]
    + [f"SELECT 'race_results_by_date', 'column_present', '{c}', CAST(0 AS BIGINT), true" for c in _GOLD_COLUMNS]
    + [f"SELECT 'race_results_by_date', 'no_nulls', '{c}', CAST(0 AS BIGINT), true" for c in _GOLD_COLUMNS]
    + ["SELECT 'race_results_by_date', 'date_order', 'date', CAST(0 AS BIGINT), true"])


def _audit_silver_rows() -> list[str]:
    rows = []
    for t, keys in sorted(_KEYS):
        lower = [k.lower() for k in keys]
        rows.append(f"SELECT '{t}' AS table_name, 'exists' AS check_name, '' AS subject, "
                    "CAST(0 AS BIGINT) AS violations, true AS passed")
        rows += [f"SELECT '{t}', 'key_columns', '{k}', CAST(0 AS BIGINT), true" for k in lower]
        rows += [f"SELECT '{t}', 'audit_columns', '{c}', CAST(0 AS BIGINT), true"
                 for c in ("processed_date", "is_valid")]
        rows.append(f"SELECT '{t}', 'lower_case', '', CAST(0 AS BIGINT), true")
        rows.append(f"SELECT '{t}', 'unique_key', '{','.join(lower)}', CAST(0 AS BIGINT), true")
    return rows


AUDIT_SILVER = "\nUNION ALL\n".join(_audit_silver_rows()) + "\nUNION ALL\n" + CHECK_PLACEHOLDER_KEYS

QUARANTINE_BAD_ROWS = """
SELECT resultId, reason FROM (
  SELECT r.resultId,
         CASE
           WHEN r.raceId IS NULL OR r.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) THEN 'unknown_race'
           WHEN r.driverId IS NULL OR r.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) THEN 'unknown_driver'
           WHEN r.constructorId IS NULL OR r.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL) THEN 'unknown_constructor'
           WHEN r.statusId IS NULL OR r.statusId NOT IN (SELECT statusId FROM status WHERE statusId IS NOT NULL) THEN 'unknown_status'
           WHEN r.position IS NOT NULL AND r.position <> '\\N'
                AND NOT (regexp_full_match(r.position, '[0-9]+') AND TRY_CAST(r.position AS BIGINT) > 0) THEN 'bad_position'
           WHEN (r.milliseconds IS NULL OR r.milliseconds <> '\\N')
                AND NOT COALESCE(regexp_full_match(r.milliseconds, '[0-9]+'), false) THEN 'bad_milliseconds'
         END AS reason
  FROM results r
) WHERE reason IS NOT NULL
"""

_LAYER_NAMES = [
    "silver_refresh", "bronze_promote", "check_placeholder_keys", "profile_columns", "table_overwrite",
    "raw_append", "gold_by_season", "gold_reports_refresh", "audit_gold", "audit_silver", "quarantine_bad_rows",
]


def layer_queries() -> dict[str, str]:
    """Reference SQL for the layer, profile and audit jobs, keyed by job name."""
    return {n: globals()[n.upper()] for n in _LAYER_NAMES}


# Reachability closure: fine for checking at test scale (it grows with the square of a component).
TEAMMATE_COMPONENTS = """
WITH RECURSIVE cars AS (
  SELECT DISTINCT raceId, constructorId, driverId FROM results WHERE driverId IS NOT NULL
), edges AS (
  SELECT DISTINCT a.driverId AS src, b.driverId AS dst
  FROM cars a JOIN cars b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
), vertices AS (
  SELECT DISTINCT driverId AS id FROM cars
), reach(id, other) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT r.id, e.dst FROM reach r JOIN edges e ON r.other = e.src
), comp AS (
  SELECT id, min(other) AS component FROM reach GROUP BY id
)
SELECT id AS driverId, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


CONSTRUCTOR_NATIONALITY_STATS = GOLD_ROWS + """
, per_nationality AS (
  SELECT constructor_nationality, count(*) FILTER (WHERE race_position = '1') AS wins,
         count(DISTINCT constructor_name) AS constructor_count
  FROM gold GROUP BY constructor_nationality
)
SELECT constructor_nationality, wins, constructor_count, wins / constructor_count AS wins_per_constructor
FROM per_nationality WHERE constructor_count > 0
ORDER BY wins DESC, constructor_nationality
"""

PRERACE_FEATURES = UNIQUE_RESULTS + (_SQL_DIR / "prerace_features.sql").read_text()
