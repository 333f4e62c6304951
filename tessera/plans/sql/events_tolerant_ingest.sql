-- Typed events of a tab-separated export; headers, blank lines and over-long lines are skipped.
WITH fields AS (
  SELECT list_transform(string_split(line, chr(9)), lambda x: CASE WHEN x NOT IN ('', '-', 'NULL', 'NaN') THEN x END) AS f
  FROM event_export_lines
  WHERE regexp_matches(line, '\S') AND line <> concat_ws(chr(9), 'event_id', 'event_description', 'created_tstamp',
    'confirmed_tstamp', 'closed_tstamp', 'event_type', 'latitude', 'longitude', 'number_of_responders', 'agency', 'road')
), numbers AS (
  SELECT f, list_transform(f[7:9], lambda x: CASE
    WHEN regexp_full_match(trim(x), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(x) AS DOUBLE) END) AS n
  FROM fields WHERE len(f) <= 11
)
SELECT f[1] AS event_id, f[2] AS event_description, f[3] AS created_tstamp, f[4] AS confirmed_tstamp, f[5] AS closed_tstamp,
  f[6] AS event_type, n[1] AS latitude, n[2] AS longitude, n[3] AS number_of_responders, f[10] AS agency, f[11] AS road
FROM numbers
