-- Listed entries exactly two levels below the dump root, whatever their extension.
SELECT path, size_bytes
FROM dump_files
WHERE starts_with(path, 'dumps/')
  AND len(string_split(substr(path, 7), '/')) = 2
