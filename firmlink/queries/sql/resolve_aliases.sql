SELECT row_id, name_norm, name_match FROM ${staged_rows}
