-- uses: order_features
SELECT order_id, product_gmv, freight_to_gmv_ratio
FROM order_features
QUALIFY rank() OVER (ORDER BY product_gmv NULLS LAST) - 1 <= 0.99 * (count(product_gmv) OVER () - 1)
    AND rank() OVER (ORDER BY freight_to_gmv_ratio NULLS LAST) - 1
        <= 0.99 * (count(freight_to_gmv_ratio) OVER () - 1)
