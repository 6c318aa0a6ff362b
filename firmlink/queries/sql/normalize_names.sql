SELECT row_id, name_norm FROM ${staged_rows}
