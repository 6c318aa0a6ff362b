-- Every name that occurs in a row or in the alias table, with its normalized form.
WITH written AS (
    SELECT company_name AS name FROM crm_company
    UNION SELECT company_name FROM purchased_company
    UNION SELECT unnest([alias, canonical_name]) FROM company_name_aliases
), split AS (
    SELECT
        name,
        regexp_extract_all(lower(coalesce(name, '')), '[a-z0-9]+') AS all_words,
        IF(len(all_words) > 1 AND all_words[1] = 'the', all_words[2:], all_words) AS words,
        IF(len(words) > 1 AND words[-1] IN forms, IF(len(words) > 2 AND words[-2] IN forms, 2, 1), 0) AS dropped
    FROM written, ${legal_forms} AS legal(forms)
)
SELECT name, coalesce(array_to_string(words[:len(words) - dropped], ' '), '') AS name_norm
FROM split
