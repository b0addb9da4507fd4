WITH counted AS (
    SELECT loan_id, month_end,
        count(*) FILTER (paid_on IS NULL OR paid_on > month_end) AS unpaid,
        count(*) FILTER ((paid_on IS NULL OR paid_on > month_end) AND due_on <= month_end) AS behind
    FROM (
        SELECT *, last_day(DATE '2023-12-01' + to_months(unnest(range(13))::INT)) AS month_end
        FROM installments
        WHERE due_on IS NOT NULL
    )
    GROUP BY loan_id, month_end
    HAVING min(due_on) <= month_end
)
SELECT loan_id, month_end,
    CASE WHEN unpaid = 0 THEN 'closed' WHEN behind = 0 THEN 'current'
        ELSE 'behind_' || least(behind, 3) END AS state
FROM counted
