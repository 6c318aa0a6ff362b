SELECT
    record_key, reviewed.status, reviewed.matched_id, confirmed IS TRUE AS confirmed, reviewed.company_id,
    by_rule.status AS rule_status
FROM ${judged_records best_match=reviewed_matches} AS reviewed JOIN ${judged_records} AS by_rule USING (record_key)
