-- Comment lines without their leading NUL characters.
SELECT path, line_no, ltrim(line, chr(0)) AS line
FROM comment_lines
