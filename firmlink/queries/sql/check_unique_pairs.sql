SELECT record_key, matched_side, matched_id, passes AS occurrences FROM ${compared_pairs} WHERE passes > 1
