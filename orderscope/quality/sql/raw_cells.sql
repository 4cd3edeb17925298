-- Every value of the nine raw tables and the order updates, as text.
-- uses: raw_rows
SELECT table_name, unnest(json_keys(content)) AS column_name, unnest(content ->> '$.*') AS value
FROM raw_rows
