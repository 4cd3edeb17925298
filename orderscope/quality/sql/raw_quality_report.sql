-- For tables that are not empty.
-- uses: raw_rows, raw_cells, relationship_profile, lookup_gaps
SELECT
    table_name,
    '*' AS subject,
    unnest(['rows', 'duplicate_rows']) AS measure,
    unnest([count(*), count(*) - count(DISTINCT content)]) AS value
FROM raw_rows GROUP BY table_name
UNION ALL
SELECT table_name, column_name, 'missing_count', count(*) - count(value) FROM raw_cells GROUP BY ALL
UNION ALL
SELECT
    table_name,
    'key',
    unnest(['null_key_rows', 'distinct_keys', 'duplicate_key_rows']),
    unnest([count(*) - count(whole), count(DISTINCT whole), count(whole) - count(DISTINCT whole)])
FROM (SELECT *, if(list_count(key) = len(key), key, NULL) AS whole FROM raw_rows)
WHERE key IS NOT NULL GROUP BY table_name
UNION ALL
SELECT
    child_table,
    child_key,
    unnest(['unmatched_child_keys', 'missing_related_keys']),
    unnest([unmatched_child_keys, parent_keys_without_child])
FROM relationship_profile WHERE child_table <> 'order_updates'
UNION ALL
SELECT table_name, column_name, 'lookup_gaps', count(value)
FROM (
    VALUES ('products', 'product_category_name'), ('customers', 'customer_zip_code_prefix'),
        ('sellers', 'seller_zip_code_prefix')
) looked_up(table_name, column_name) LEFT JOIN lookup_gaps USING (table_name, column_name)
GROUP BY ALL
