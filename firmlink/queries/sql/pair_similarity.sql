SELECT record_key, matched_side, matched_id, name_sim, addr_sim FROM ${compared_pairs}
