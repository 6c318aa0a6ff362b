SELECT row_id, web_domain FROM ${staged_rows}
