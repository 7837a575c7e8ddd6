-- Cumulative lines and bytes per comment archive at every 1,000,000 lines.
WITH buckets AS (
  SELECT path,
         CAST(ceil(line_no / 1000000.0) AS BIGINT) AS bucket,
         count(*) AS n,
         sum(strlen(line) - CASE WHEN suffix(line, chr(13)) THEN 1 ELSE 0 END) AS b
  FROM comment_lines
  GROUP BY 1, 2
)
SELECT path, bucket,
       sum(n) OVER w::BIGINT AS cum_lines,
       sum(b) OVER w::BIGINT AS cum_bytes
FROM buckets
WINDOW w AS (PARTITION BY path ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
