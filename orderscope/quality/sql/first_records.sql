WITH leading_records AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY table_name ORDER BY record_id))::INTEGER AS position,
        regexp_extract_all(record_text || ',', '(?:"(?:[^"]|"")*"|[^",\r\n]*),') AS fields,
        array_to_string(fields, '') = record_text || ',' AS sound
    FROM csv_records
    QUALIFY position <= 5
),
cells AS (
    SELECT *, unnest(if(sound, range(1, len(fields) + 1), [0]))::INTEGER AS field_number
    FROM leading_records
)
SELECT
    cells.table_name,
    position,
    record_id,
    field_number,
    column_name,
    nullif(
        CASE
            WHEN NOT sound THEN record_text
            WHEN fields[field_number] LIKE '"%' THEN replace(fields[field_number][2:-3], '""', '"')
            ELSE left(fields[field_number], -1)
        END,
        ''
    ) AS value
FROM cells
LEFT JOIN information_schema.columns AS known
    ON known.table_name = 'raw_' || cells.table_name AND ordinal_position = field_number
