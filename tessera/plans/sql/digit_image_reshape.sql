-- Each flat vector as 28 rows of 28 values.
WITH d AS (
  SELECT * FROM digit_vectors
  WHERE pixels IS NOT NULL AND len(pixels) = 784 AND label BETWEEN 0 AND 9 AND split IN ('train', 'test')
    AND list_bool_and(list_transform(pixels, lambda x: x IS NOT NULL AND NOT isnan(x) AND x >= 0 AND x <= 255))
)
SELECT vec_id, label, list_transform(generate_series(0, 27), lambda r: pixels[r * 28 + 1 : r * 28 + 28]) AS image FROM d
