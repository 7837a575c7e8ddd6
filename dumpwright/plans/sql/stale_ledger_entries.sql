-- Ledger rows for unlisted archives, or done archives without lines or with another line count.
WITH discovered AS (
  SELECT path FROM dump_files
  WHERE starts_with(path, 'dumps/') AND len(string_split(substr(path, 7), '/')) = 2
), counts AS (
  SELECT path, count(*) AS n
  FROM (SELECT path FROM comment_lines UNION ALL SELECT path FROM submission_lines)
  GROUP BY path
), checked AS (
  SELECT l.fname,
         CASE WHEN d.path IS NULL THEN 'not_listed'
              WHEN l.is_done AND c.n IS NULL THEN 'done_without_lines'
              WHEN l.is_done AND l.total_lines <> c.n THEN 'count_mismatch'
         END AS issue,
         l.total_lines
  FROM load_ledger l
  LEFT JOIN discovered d ON d.path = l.fname
  LEFT JOIN counts c ON c.path = l.fname
)
SELECT fname, issue, total_lines FROM checked WHERE issue IS NOT NULL
