-- For tables that are not empty.
-- uses: linked_keys
SELECT
    child_table,
    child_key,
    count(*) FILTER (is_child) AS child_rows,
    count(DISTINCT value) FILTER (is_child) AS unique_child_keys,
    count(DISTINCT value) - count(DISTINCT value) FILTER (NOT is_child) AS unmatched_child_keys,
    count(DISTINCT value) - unique_child_keys AS parent_keys_without_child
FROM linked_keys
GROUP BY child_table, child_key
