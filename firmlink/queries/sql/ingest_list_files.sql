WITH records AS MATERIALIZED ${file_records}, bound AS (
    SELECT source_file, record.row_num, [
        nullif(record.cells[len(header.cells) + 1 - list_position(list_reverse(header.cells), name)], '')
        FOR name IN ['company_name', 'address_1', 'address_2', 'address_3', 'city', 'state', 'zip', 'website',
                     'primary_phone_number']
    ] AS field
    FROM records AS record JOIN records AS header USING (source_file)
    WHERE header.row_num = 0 AND record.row_num > 0
)
SELECT
    source_file, row_num, field[1] AS company_name, field[2] AS address_1, field[3] AS address_2, field[4] AS address_3,
    field[5] AS city, field[6] AS state, field[7] AS zip, field[8] AS website, field[9] AS primary_phone_number
FROM bound
