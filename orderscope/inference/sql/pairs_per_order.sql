-- uses: geo_pairs
SELECT pairs, count(*) AS orders
FROM (SELECT count(*) AS pairs FROM geo_pairs GROUP BY order_id)
GROUP BY pairs
