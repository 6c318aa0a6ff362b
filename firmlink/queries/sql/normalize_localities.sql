SELECT row_id, city_norm, state_norm, zip5 FROM ${staged_rows}
