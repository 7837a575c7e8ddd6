-- Comment lines after the saved line of archives that are not done.
SELECT c.path, c.line_no, c.line
FROM comment_lines c
LEFT JOIN load_ledger l ON l.fname = c.path
WHERE NOT coalesce(l.is_done, false)
  AND c.line_no > coalesce(l.total_lines, 0)
