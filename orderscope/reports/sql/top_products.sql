-- uses: product_sales
SELECT * FROM product_sales ORDER BY gmv_rank, product_id LIMIT 20
