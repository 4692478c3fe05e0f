WITH tipped AS (
    FROM stored_trips WHERE tip_amount > 0 AND isfinite(tip_amount)
), quartiles AS (
    SELECT dolocationid, quantile_cont(tip_amount, 0.25) AS q1, quantile_cont(tip_amount, 0.75) AS q3
    FROM tipped
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT row_id, dolocationid, tip_amount, q3 + 3 * (q3 - q1) AS upper_fence
FROM tipped
JOIN quartiles USING (dolocationid)
WHERE tip_amount > upper_fence + 0.001
