-- Gold race-results rows computed from the landed tables: silver forms
-- (text values, Unknown/DNF fill, first row per filled key by the other
-- columns ascending with NULLs last), joined as the gold table joins them.
WITH
silver_results AS (
  SELECT
    COALESCE(CAST(resultId AS VARCHAR), 'Unknown') AS resultid,
    COALESCE(CAST(raceId AS VARCHAR), 'Unknown') AS raceid,
    COALESCE(CAST(driverId AS VARCHAR), 'Unknown') AS driverid,
    COALESCE(CAST(constructorId AS VARCHAR), 'Unknown') AS constructorid,
    COALESCE(CAST(number AS VARCHAR), 'Unknown') AS number,
    COALESCE(CAST(grid AS VARCHAR), 'Unknown') AS grid,
    CASE WHEN CAST(position AS VARCHAR) IS NULL OR CAST(position AS VARCHAR) = '\N' THEN 'DNF' ELSE CAST(position AS VARCHAR) END AS position,
    COALESCE(CAST(positionText AS VARCHAR), 'Unknown') AS positiontext,
    COALESCE(CAST(positionOrder AS VARCHAR), 'Unknown') AS positionorder,
    COALESCE(CAST(points AS VARCHAR), 'Unknown') AS points,
    COALESCE(CAST(laps AS VARCHAR), 'Unknown') AS laps,
    COALESCE(CAST(time AS VARCHAR), 'Unknown') AS time,
    COALESCE(CAST(milliseconds AS VARCHAR), 'Unknown') AS milliseconds,
    COALESCE(CAST(fastestLap AS VARCHAR), 'Unknown') AS fastestlap,
    COALESCE(CAST(rank AS VARCHAR), 'Unknown') AS rank,
    COALESCE(CAST(fastestLapTime AS VARCHAR), 'Unknown') AS fastestlaptime,
    COALESCE(CAST(fastestLapSpeed AS VARCHAR), 'Unknown') AS fastestlapspeed,
    COALESCE(CAST(statusId AS VARCHAR), 'Unknown') AS statusid
  FROM (SELECT *, row_number() OVER (PARTITION BY COALESCE(CAST(resultId AS VARCHAR), 'Unknown') ORDER BY raceId ASC NULLS LAST, driverId ASC NULLS LAST, constructorId ASC NULLS LAST, number ASC NULLS LAST, grid ASC NULLS LAST, position ASC NULLS LAST, positionText ASC NULLS LAST, positionOrder ASC NULLS LAST, points ASC NULLS LAST, laps ASC NULLS LAST, time ASC NULLS LAST, milliseconds ASC NULLS LAST, fastestLap ASC NULLS LAST, rank ASC NULLS LAST, fastestLapTime ASC NULLS LAST, fastestLapSpeed ASC NULLS LAST, statusId ASC NULLS LAST) AS _rn FROM results)
  WHERE _rn = 1
),
silver_drivers AS (
  SELECT
    COALESCE(CAST(driverId AS VARCHAR), 'Unknown') AS driverid,
    COALESCE(CAST(driverRef AS VARCHAR), 'Unknown') AS driverref,
    COALESCE(CAST(number AS VARCHAR), 'Unknown') AS number,
    COALESCE(CAST(code AS VARCHAR), 'Unknown') AS code,
    COALESCE(CAST(forename AS VARCHAR), 'Unknown') AS forename,
    COALESCE(CAST(surname AS VARCHAR), 'Unknown') AS surname,
    COALESCE(strftime(dob, '%Y-%m-%d'), 'Unknown') AS dob,
    COALESCE(CAST(nationality AS VARCHAR), 'Unknown') AS nationality,
    COALESCE(CAST(url AS VARCHAR), 'Unknown') AS url
  FROM (SELECT *, row_number() OVER (PARTITION BY COALESCE(CAST(driverId AS VARCHAR), 'Unknown') ORDER BY driverRef ASC NULLS LAST, number ASC NULLS LAST, code ASC NULLS LAST, forename ASC NULLS LAST, surname ASC NULLS LAST, dob ASC NULLS LAST, nationality ASC NULLS LAST, url ASC NULLS LAST) AS _rn FROM drivers)
  WHERE _rn = 1
),
silver_constructors AS (
  SELECT
    COALESCE(CAST(constructorId AS VARCHAR), 'Unknown') AS constructorid,
    COALESCE(CAST(constructorRef AS VARCHAR), 'Unknown') AS constructorref,
    COALESCE(CAST(name AS VARCHAR), 'Unknown') AS name,
    COALESCE(CAST(nationality AS VARCHAR), 'Unknown') AS nationality,
    COALESCE(CAST(url AS VARCHAR), 'Unknown') AS url
  FROM (SELECT *, row_number() OVER (PARTITION BY COALESCE(CAST(constructorId AS VARCHAR), 'Unknown') ORDER BY constructorRef ASC NULLS LAST, name ASC NULLS LAST, nationality ASC NULLS LAST, url ASC NULLS LAST) AS _rn FROM constructors)
  WHERE _rn = 1
),
silver_races AS (
  SELECT
    COALESCE(CAST(raceId AS VARCHAR), 'Unknown') AS raceid,
    COALESCE(CAST(year AS VARCHAR), 'Unknown') AS year,
    COALESCE(CAST(round AS VARCHAR), 'Unknown') AS round,
    COALESCE(CAST(circuitId AS VARCHAR), 'Unknown') AS circuitid,
    COALESCE(CAST(name AS VARCHAR), 'Unknown') AS name,
    COALESCE(strftime(date, '%Y-%m-%d'), 'Unknown') AS date,
    COALESCE(CAST(time AS VARCHAR), 'Unknown') AS time,
    COALESCE(CAST(url AS VARCHAR), 'Unknown') AS url
  FROM (SELECT *, row_number() OVER (PARTITION BY COALESCE(CAST(raceId AS VARCHAR), 'Unknown') ORDER BY year ASC NULLS LAST, round ASC NULLS LAST, circuitId ASC NULLS LAST, name ASC NULLS LAST, date ASC NULLS LAST, time ASC NULLS LAST, url ASC NULLS LAST) AS _rn FROM races)
  WHERE _rn = 1
),
silver_circuits AS (
  SELECT
    COALESCE(CAST(circuitId AS VARCHAR), 'Unknown') AS circuitid,
    COALESCE(CAST(circuitRef AS VARCHAR), 'Unknown') AS circuitref,
    COALESCE(CAST(name AS VARCHAR), 'Unknown') AS name,
    COALESCE(CAST(location AS VARCHAR), 'Unknown') AS location,
    COALESCE(CAST(country AS VARCHAR), 'Unknown') AS country,
    COALESCE(CAST(lat AS VARCHAR), 'Unknown') AS lat,
    COALESCE(CAST(lng AS VARCHAR), 'Unknown') AS lng,
    COALESCE(CAST(alt AS VARCHAR), 'Unknown') AS alt,
    COALESCE(CAST(url AS VARCHAR), 'Unknown') AS url
  FROM (SELECT *, row_number() OVER (PARTITION BY COALESCE(CAST(circuitId AS VARCHAR), 'Unknown') ORDER BY circuitRef ASC NULLS LAST, name ASC NULLS LAST, location ASC NULLS LAST, country ASC NULLS LAST, lat ASC NULLS LAST, lng ASC NULLS LAST, alt ASC NULLS LAST, url ASC NULLS LAST) AS _rn FROM circuits)
  WHERE _rn = 1
),
silver_qualifying AS (
  SELECT
    COALESCE(CAST(qualifyId AS VARCHAR), 'Unknown') AS qualifyid,
    COALESCE(CAST(raceId AS VARCHAR), 'Unknown') AS raceid,
    COALESCE(CAST(driverId AS VARCHAR), 'Unknown') AS driverid,
    COALESCE(CAST(constructorId AS VARCHAR), 'Unknown') AS constructorid,
    COALESCE(CAST(number AS VARCHAR), 'Unknown') AS number,
    CASE WHEN CAST(position AS VARCHAR) IS NULL OR CAST(position AS VARCHAR) = '\N' THEN 'DNF' ELSE CAST(position AS VARCHAR) END AS position,
    COALESCE(CAST(q1 AS VARCHAR), 'Unknown') AS q1,
    COALESCE(CAST(q2 AS VARCHAR), 'Unknown') AS q2,
    COALESCE(CAST(q3 AS VARCHAR), 'Unknown') AS q3
  FROM (SELECT *, row_number() OVER (PARTITION BY COALESCE(CAST(qualifyId AS VARCHAR), 'Unknown') ORDER BY raceId ASC NULLS LAST, driverId ASC NULLS LAST, constructorId ASC NULLS LAST, number ASC NULLS LAST, position ASC NULLS LAST, q1 ASC NULLS LAST, q2 ASC NULLS LAST, q3 ASC NULLS LAST) AS _rn FROM qualifying)
  WHERE _rn = 1
),
gold AS (
  SELECT
    ra.date AS date, ra.name AS race_name, ci.name AS circuit_name, ci.location AS circuit_location,
    ci.country AS circuit_country, d.forename AS driver_forename, d.surname AS driver_surname,
    d.nationality AS driver_nationality, c.name AS constructor_name, c.nationality AS constructor_nationality,
    r.position AS race_position, COALESCE(q.position, 'Unknown') AS qualifying_position
  FROM silver_results r
  JOIN silver_drivers d ON r.driverid = d.driverid
  JOIN silver_constructors c ON r.constructorid = c.constructorid
  JOIN silver_races ra ON r.raceid = ra.raceid
  JOIN silver_circuits ci ON ra.circuitid = ci.circuitid
  LEFT JOIN silver_qualifying q ON q.raceid = r.raceid AND q.driverid = r.driverid
)
