-- Lines and UTF-8 bytes (no terminator, no carriage return before it) per archive.
WITH lines AS (
  SELECT path, strlen(line) - CASE WHEN suffix(line, chr(13)) THEN 1 ELSE 0 END AS bytes
  FROM (SELECT path, line FROM comment_lines UNION ALL SELECT path, line FROM submission_lines)
)
SELECT path,
       count(*) AS total_lines,
       sum(bytes)::BIGINT AS total_read,
       round(sum(bytes) / 1073741824.0, 2) AS gib,
       true AS is_done
FROM lines
GROUP BY path
