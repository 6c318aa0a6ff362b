SELECT row_id, address_norm, street_num FROM ${staged_rows}
