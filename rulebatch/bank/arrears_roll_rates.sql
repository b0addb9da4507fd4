-- uses: month_end_states
SELECT b.month_end, a.state AS from_state, b.state AS to_state, count(*) AS loan_count,
    count(*) / sum(count(*)) OVER (PARTITION BY b.month_end, a.state) AS share
FROM month_end_states a
JOIN month_end_states b ON a.loan_id = b.loan_id AND b.month_end = last_day(a.month_end + 1)
WHERE a.state <> 'closed'
GROUP BY b.month_end, a.state, b.state
