SELECT (row_number() OVER (ORDER BY loaded_at DESC, model_name, invocation_id, row_count))::INT AS sort_position, *
FROM build_audit
QUALIFY sort_position <= 200
