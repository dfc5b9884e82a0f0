-- One clean reading per date for station 990417-00121.
WITH weather AS (
    SELECT DISTINCT obs_date,
           CASE WHEN temp_f = 9999.9 THEN NULL ELSE temp_f END AS temp_f,
           CASE WHEN prcp_in = 99.99 THEN NULL ELSE prcp_in END AS prcp_in
    FROM daily_weather
    WHERE station_id = '990417-00121'
)
SELECT obs_date, temp_f, prcp_in FROM weather
