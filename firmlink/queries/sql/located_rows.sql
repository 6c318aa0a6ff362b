-- Staged rows with the zip, city and state of the postal directory's entry that fits them best.
WITH staged AS MATERIALIZED ${staged_rows}, fits AS (
    SELECT DISTINCT ON (row_id) * FROM ${postal_candidates}
    WHERE starts_with(written || ' ', street || ' ')
    ORDER BY row_id, length(street) DESC, range_id
)
SELECT
    staged.* REPLACE (
        coalesce(fits.zip5, staged.zip5) AS zip5,
        coalesce(fits.city_norm, staged.city_norm) AS city_norm,
        coalesce(fits.state_norm, staged.state_norm) AS state_norm
    ),
    range_id
FROM staged LEFT JOIN fits USING (row_id)
