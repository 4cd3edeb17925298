-- uses: seller_sales
SELECT * FROM seller_sales ORDER BY gmv_rank, seller_id LIMIT 20
