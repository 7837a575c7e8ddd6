-- Row counts of the stored tables.
SELECT 'submissions' AS target, count(*)::DOUBLE AS rows_estimate FROM stored_submissions
UNION ALL
SELECT 'comments' AS target, count(*)::DOUBLE AS rows_estimate FROM stored_comments
