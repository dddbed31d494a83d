WITH files AS (
    SELECT file_name, arg_min(raw_line, line_no) = 'user_id,song_id,timestamp,duration_sec' AS header_ok
    FROM log_csv_lines
    GROUP BY file_name
),
judged AS (
    SELECT file_name,
           CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN NOT regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^,"]*)){4}') THEN 'bad_shape'
                WHEN list_count(fields) < 4 THEN 'missing_value'
                WHEN "timestamp" IS NULL THEN 'bad_time'
                WHEN duration_sec IS NULL THEN 'bad_duration'
                ELSE 'accepted' END AS verdict
    FROM delivered_logs JOIN files USING (file_name)
)
SELECT file_name, header_ok, count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'bad_header') AS bad_header,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'missing_value') AS missing_value,
       count(*) FILTER (verdict = 'bad_time') AS bad_time,
       count(*) FILTER (verdict = 'bad_duration') AS bad_duration,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM files LEFT JOIN judged USING (file_name)
GROUP BY file_name, header_ok
