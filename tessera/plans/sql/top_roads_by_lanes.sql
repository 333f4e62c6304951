-- The ten roads with the most lanes, ties by name.
WITH c AS (SELECT road, COUNT(*) AS n_lanes FROM lane_inventory WHERE road IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_lanes DESC, road COLLATE "C") AS INTEGER) AS rank, road, n_lanes
FROM c ORDER BY n_lanes DESC, road COLLATE "C" LIMIT 10
