-- Stored submissions created before 1990 (UTC).
SELECT *
FROM stored_submissions
WHERE created_utc < TIMESTAMPTZ '1990-01-01 00:00:00+00'
