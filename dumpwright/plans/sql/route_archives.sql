-- Record kind of each discovered archive, from its file name only.
SELECT path,
       CASE WHEN contains(regexp_extract(path, '[^/]*$'), 'RS_') THEN 'submission' ELSE 'comment' END AS kind
FROM dump_files
WHERE starts_with(path, 'dumps/')
  AND len(string_split(substr(path, 7), '/')) = 2
