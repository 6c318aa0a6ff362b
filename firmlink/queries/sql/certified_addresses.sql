WITH scored AS (
    SELECT *, array_to_string(split(written, ' ')[:len(split(street, ' '))], ' ') AS as_many_words,
        round(jaro_winkler_similarity(as_many_words, street), 9) AS score
    FROM ${postal_candidates}
), best AS (
    SELECT DISTINCT ON (row_id) * FROM scored WHERE score >= 0.85
    ORDER BY row_id, score DESC, length(street) DESC, range_id
)
SELECT
    row_id, address_norm,
    CASE
        WHEN street_num IS NULL THEN 'no_number'
        WHEN range_id IS NULL THEN 'not_found'
        ELSE IF(score = 1, 'verified', 'corrected')
    END AS verdict,
    range_id, split_part(address_norm, ' ', 1) || ' ' || street AS certified_address,
    coalesce(best.zip5, staged.zip5) AS zip5,
    coalesce(best.city_norm, staged.city_norm) AS city_norm,
    coalesce(best.state_norm, staged.state_norm) AS state_norm
FROM ${staged_rows} AS staged LEFT JOIN best USING (row_id)
