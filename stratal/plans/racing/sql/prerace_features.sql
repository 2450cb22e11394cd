-- What was known of each result's driver before the race: every earlier result and standings row of the driver is listed.
, calendar AS (SELECT raceId, circuitId, {'y': year, 'r': round, 'i': raceId} AS at FROM races)
, entries AS (SELECT r.resultId, r.raceId, r.driverId, r.position, r.positionOrder, c.circuitId, c.at
              FROM unique_results r JOIN calendar c USING (raceId))
, earlier AS (
  SELECT e.resultId, b.position, b.positionOrder, b.circuitId = e.circuitId AS same_circuit,
         row_number() OVER (PARTITION BY e.resultId ORDER BY b.at DESC, b.resultId DESC) AS back
  FROM entries e JOIN entries b ON b.driverId = e.driverId AND b.at < e.at
)
, experience AS (
  SELECT resultId, count(*) AS starts, count(*) FILTER (WHERE position = '1') AS wins, count(*) FILTER (WHERE same_circuit) AS circuit_starts,
         avg(positionOrder) FILTER (WHERE back <= 5) AS recent_order
  FROM earlier GROUP BY resultId
)
, standings AS (
  SELECT e.resultId, d.raceId, d.points, d.position,
         row_number() OVER (PARTITION BY e.resultId ORDER BY c.at DESC, d.driverStandingsId DESC) AS back
  FROM entries e JOIN driver_standings d ON d.driverId = e.driverId JOIN calendar c ON c.raceId = d.raceId AND c.at < e.at
)
SELECT e.resultId, e.raceId, e.driverId, s.raceId AS standings_race, s.points AS standings_points, s.position AS standings_position,
       coalesce(x.starts, 0) AS starts, coalesce(x.wins, 0) AS wins, coalesce(x.circuit_starts, 0) AS circuit_starts, x.recent_order
FROM entries e LEFT JOIN experience x USING (resultId) LEFT JOIN standings s ON s.resultId = e.resultId AND s.back = 1
