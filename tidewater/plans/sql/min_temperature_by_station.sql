-- Lowest TMIN reading per station in degrees Fahrenheit.
WITH fields AS (
  SELECT string_split(line, ',') AS f FROM weather_lines
), readings AS (
  SELECT f[1] AS station_id, f[2] AS obs_date, f[3] AS element, CAST(f[4] AS DOUBLE) AS value
  FROM fields
  WHERE len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') AND CAST(f[4] AS DOUBLE) <> -9999
)
SELECT station_id, min(value * 0.1::DOUBLE * (9.0::DOUBLE / 5.0::DOUBLE) + 32.0::DOUBLE) AS min_temp_f
FROM readings WHERE contains(element, 'TMIN') GROUP BY station_id
