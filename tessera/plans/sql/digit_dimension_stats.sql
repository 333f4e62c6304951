-- Sum, min, max and mean of each pixel position over well-formed training vectors.
WITH d AS (
  SELECT * FROM digit_vectors
  WHERE pixels IS NOT NULL AND len(pixels) = 784 AND label BETWEEN 0 AND 9 AND split IN ('train', 'test')
    AND list_bool_and(list_transform(pixels, lambda x: x IS NOT NULL AND NOT isnan(x) AND x >= 0 AND x <= 255))
),
c AS (SELECT unnest(pixels) AS v, unnest(generate_series(0, 783)) AS position FROM d WHERE split = 'train')
SELECT CAST(position AS INTEGER) AS position, SUM(v) AS sum, MIN(v) AS min, MAX(v) AS max, AVG(v) AS mean FROM c GROUP BY 1
