-- US window dates that are no holiday.
WITH cal AS (SELECT * FROM holiday_calendar WHERE region = 'US'),
holidays AS (SELECT DISTINCT primary_date AS d FROM cal),
windows AS (
    SELECT DISTINCT CAST(unnest(generate_series(
        CAST(primary_date - CAST(preholiday_days AS INTEGER) AS TIMESTAMP),
        CAST(primary_date + CAST(postholiday_days AS INTEGER) AS TIMESTAMP),
        INTERVAL 1 DAY)) AS DATE) AS d
    FROM cal
)
SELECT d AS adjacent_date FROM windows WHERE d NOT IN (SELECT d FROM holidays)
