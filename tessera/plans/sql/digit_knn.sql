-- Brute-force four nearest training vectors of each test vector.
WITH d AS (
  SELECT * FROM digit_vectors
  WHERE pixels IS NOT NULL AND len(pixels) = 784 AND label BETWEEN 0 AND 9 AND split IN ('train', 'test')
    AND list_bool_and(list_transform(pixels, lambda x: x IS NOT NULL AND NOT isnan(x) AND x >= 0 AND x <= 255))
),
te AS (SELECT vec_id, label, pixels FROM d WHERE split = 'test'),
tr AS (SELECT vec_id, label, pixels FROM d WHERE split = 'train'),
dist AS (
  SELECT te.vec_id AS test_id, tr.vec_id AS train_id, tr.label AS train_label,
    sqrt(list_sum(list_transform(list_zip(te.pixels, tr.pixels), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance
  FROM te CROSS JOIN tr
),
nn AS (
  SELECT * FROM (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY test_id ORDER BY distance, train_id) AS INTEGER) AS rank FROM dist
  ) WHERE rank <= 4
),
votes AS (SELECT test_id, train_label, COUNT(*) AS c FROM nn GROUP BY 1, 2),
pred AS (
  SELECT test_id, CAST(arg_max(train_label, c * 100 - train_label) AS INTEGER) AS prediction FROM votes GROUP BY 1
),
cls AS (SELECT te.vec_id AS test_id, te.label, pred.prediction FROM te JOIN pred ON pred.test_id = te.vec_id)
SELECT test_id, rank, train_id, train_label, distance FROM nn
