WITH records AS MATERIALIZED ${file_records}, headers AS (
    SELECT source_file, cells AS names,
        ['company_name', 'address_1', 'address_2', 'address_3', 'city', 'state', 'zip', 'website',
         'primary_phone_number'] AS declared
    FROM records WHERE row_num = 0
)
SELECT
    source_file,
    count(*) - 1 AS records,
    coalesce(array_to_string(list_sort([n FOR n IN declared IF n NOT IN names]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort([n FOR n IN list_distinct(names) IF n NOT IN declared]), ','), '') AS unknown_columns,
    count(*) FILTER (len(cells) <> len(names)) AS ragged_records
FROM headers JOIN records USING (source_file)
GROUP BY source_file, names, declared
