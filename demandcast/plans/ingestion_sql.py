"""DuckDB reference queries for validating raw text lines and parsing them into typed columns."""

VALIDATED_LINES = """
    SELECT line_id, file_name, string_split(line_text, '|') AS fields,
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN starts_with(line_text, 'attendance_id|') THEN 'header'
                WHEN len(fields) <> 6 THEN 'field_count'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_id'
                WHEN length(fields[2]) <> 10
                  OR TRY_CAST(fields[2] AS DATE)::VARCHAR IS DISTINCT FROM fields[2]
                THEN 'bad_date'
                WHEN fields[5] <> '' AND (length(fields[5]) <> 19
                  OR TRY_CAST(fields[5] AS TIMESTAMP)::VARCHAR IS DISTINCT FROM fields[5])
                THEN 'bad_timestamp'
                ELSE 'ok' END AS status
    FROM attendance_lines
"""

TYPED_LINES = f"""
    SELECT line_id, status, kept[1]::BIGINT AS attendance_id, kept[2]::DATE AS arrival_date,
           nullif(kept[3], '') AS dept_type, nullif(kept[4], '') AS site_code,
           nullif(kept[5], '')::TIMESTAMP AS ambulance_ts, nullif(kept[6], '') AS note
    FROM (SELECT *, if(status = 'ok', fields, NULL) AS kept FROM ({VALIDATED_LINES}))
"""
