-- Distinct holiday dates of region US.
SELECT DISTINCT primary_date AS holiday_date FROM holiday_calendar WHERE region = 'US'
