-- Archives whose kind by file name differs from the kind by whole path.
SELECT path, kind_by_name, kind_by_path
FROM (
  SELECT path,
         CASE WHEN contains(regexp_extract(path, '[^/]*$'), 'RS_') THEN 'submission' ELSE 'comment' END AS kind_by_name,
         CASE WHEN contains(path, 'RS_') THEN 'submission' ELSE 'comment' END AS kind_by_path
  FROM dump_files
  WHERE starts_with(path, 'dumps/')
    AND len(string_split(substr(path, 7), '/')) = 2
)
WHERE kind_by_name <> kind_by_path
