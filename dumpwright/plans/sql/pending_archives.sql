-- Routed archives without a done ledger entry, with the saved line count.
WITH routed AS (
  SELECT path,
         CASE WHEN contains(regexp_extract(path, '[^/]*$'), 'RS_') THEN 'submission' ELSE 'comment' END AS kind
  FROM dump_files
  WHERE starts_with(path, 'dumps/')
    AND len(string_split(substr(path, 7), '/')) = 2
)
SELECT r.path, r.kind, coalesce(l.total_lines, 0)::BIGINT AS resume_after
FROM routed r
LEFT JOIN load_ledger l ON l.fname = r.path
WHERE NOT coalesce(l.is_done, false)
