-- Results with one row per resultId: the row that is smallest by the other
-- columns in table order, ascending, NULLs last (native types kept).
WITH unique_results AS (
  SELECT * EXCLUDE (_rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY resultId ORDER BY raceId ASC NULLS LAST, driverId ASC NULLS LAST, constructorId ASC NULLS LAST, number ASC NULLS LAST, grid ASC NULLS LAST, position ASC NULLS LAST, positionText ASC NULLS LAST, positionOrder ASC NULLS LAST, points ASC NULLS LAST, laps ASC NULLS LAST, time ASC NULLS LAST, milliseconds ASC NULLS LAST, fastestLap ASC NULLS LAST, rank ASC NULLS LAST, fastestLapTime ASC NULLS LAST, fastestLapSpeed ASC NULLS LAST, statusId ASC NULLS LAST) AS _rn FROM results)
  WHERE _rn = 1
)
