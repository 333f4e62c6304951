-- One row per zone, line and lane from the zone's measure files, aligned by line number.
WITH cells AS (
  SELECT DISTINCT zone_id, line_no, measure, line, string_split(line, chr(9)) AS c FROM zone_matrix_lines
), lanes AS (
  SELECT zone_id, unnest(generate_series(1, max(len(c)))) AS lane_number FROM cells WHERE measure <> 'timestamp' GROUP BY zone_id
), found AS (
  SELECT DISTINCT zone_id, line_no FROM cells
), long AS (
  SELECT zone_id, line_no, lane_number, measure, CASE WHEN regexp_full_match(trim(c[lane_number]),
    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c[lane_number]) AS DOUBLE) END AS v, line
  FROM found JOIN lanes USING (zone_id) JOIN cells USING (zone_id, line_no)
)
SELECT zone_id, line_no, CAST(lane_number AS INTEGER) AS lane_number,
  max(CASE WHEN measure = 'timestamp' THEN TRY_CAST(nullif(line, '') AS TIMESTAMP) END) AS ts,
  max(v) FILTER (measure = 'flow') AS flow, max(v) FILTER (measure = 'speed') AS speed,
  max(v) FILTER (measure = 'occupancy') AS occupancy, max(v) FILTER (measure = 'prob') AS prob
FROM long GROUP BY zone_id, line_no, lane_number
