-- Requests, total, mean and median size per response code.
SELECT response_code, COUNT(*) AS requests, SUM(size) AS total, AVG(size) AS mean, quantile_cont(size, 0.5) AS median
FROM access_log WHERE response_code IS NOT NULL GROUP BY 1
