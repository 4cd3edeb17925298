SELECT
    unnest(['descriptive', 'physical']) AS field_group,
    count(*) AS total_rows,
    count(*) - unnest([
        count(coalesce(
            length(product_category_name),
            product_name_lenght,
            product_description_lenght,
            product_photos_qty
        )),
        count(coalesce(product_weight_g, product_length_cm, product_height_cm, product_width_cm))
    ]) AS all_missing_rows
FROM raw_products
