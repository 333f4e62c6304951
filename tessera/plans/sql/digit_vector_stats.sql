-- Length, sum, min and max of the present entries of every stored vector.
SELECT vec_id, CAST(len(pixels) AS INTEGER) AS length,
  CASE WHEN len(list_filter(pixels, lambda x: x IS NOT NULL)) > 0 THEN list_sum(list_filter(pixels, lambda x: x IS NOT NULL)) END AS sum,
  CASE WHEN len(list_filter(pixels, lambda x: x IS NOT NULL)) > 0 THEN list_min(list_filter(pixels, lambda x: x IS NOT NULL)) END AS min,
  CASE WHEN len(list_filter(pixels, lambda x: x IS NOT NULL)) > 0 THEN list_max(list_filter(pixels, lambda x: x IS NOT NULL)) END AS max
FROM digit_vectors
