WITH counts AS (
    SELECT feature, cell, count(*) AS n, count(*) FILTER (relapsed = 'Ja') AS ja,
        CASE WHEN feature IN ('goal_reached', 'age') THEN cell::INT END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM usable_outcomes)
    UNPIVOT (cell FOR feature IN (option_id, gender, marital_status_id, residence_id,
                                  classification, theme_id, score, goal_reached, age))
    GROUP BY feature, cell
), sides AS (
    SELECT s.feature, s.cell, s.number, v.n, v.ja,
        coalesce(v.number <= s.number, v.cell = s.cell) AS goes_left
    FROM counts s JOIN counts v USING (feature)
), splits AS (
    SELECT feature, cell, number, sum(ja) / sum(n) AS rate,
        (sum(n) FILTER (goes_left))::BIGINT AS left_rows,
        (sum(n) FILTER (NOT goes_left))::BIGINT AS right_rows,
        sum(ja) FILTER (goes_left) / left_rows AS left_rate,
        sum(ja) FILTER (NOT goes_left) / right_rows AS right_rate
    FROM sides
    GROUP BY feature, cell, number
    HAVING right_rows > 0
), best AS (
    SELECT *, 2 * rate * (1 - rate)
        - 2 * (left_rows * left_rate * (1 - left_rate) + right_rows * right_rate * (1 - right_rate))
        / (left_rows + right_rows) AS gain
    FROM splits
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12
)
SELECT feature, cell AS split_value, gain, left_rows, right_rows, left_rate, right_rate
FROM best
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY number, cell) = 1
