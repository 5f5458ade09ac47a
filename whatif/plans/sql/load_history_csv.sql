WITH good AS MATERIALIZED (
    SELECT file_name, [nullif(f, '') FOR f IN fields] AS f
    FROM checked_lines
    WHERE status = 'accepted'
)
SELECT file_name, f[1]::BIGINT AS option_id, f[3]::BIGINT AS subject_id, f[4] AS gender,
    strptime(f[5], '%Y-%m-%d %H:%M:%S')::DATE AS birth_date, f[6]::BIGINT AS marital_status_id,
    f[7]::BIGINT AS residence_id, f[8]::BIGINT AS case_id, f[9] AS classification,
    f[10]::BIGINT AS theme_id, f[11]::BIGINT AS score_parent_id, f[12]::INT AS score,
    f[14]::INT AS goal_reached, f[15] AS relapsed
FROM good
