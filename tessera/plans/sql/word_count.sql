-- Occurrences of every word split at runs of ASCII white space.
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY 1
