SELECT
    row_id, phone10,
    IF(regexp_full_match(primary_phone_number, '(\D*\d){10}\D*'),
       printf('(%s) %s-%s', phone10[:3], phone10[4:6], phone10[7:]),
       primary_phone_number) AS phone_display
FROM ${staged_rows}
