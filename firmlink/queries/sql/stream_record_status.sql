SELECT record_key, status, matched_id, matched_name FROM ${judged_records}
