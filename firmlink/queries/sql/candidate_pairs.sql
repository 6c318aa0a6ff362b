SELECT record_key, matched_side, matched_id FROM ${compared_pairs}
