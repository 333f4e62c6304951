-- Pairs of listings of one cluster, once each.
SELECT x.listing_id AS id_x, y.listing_id AS id_y
FROM restaurant_listings x JOIN restaurant_listings y ON x.cluster_id = y.cluster_id AND x.listing_id > y.listing_id
