-- uses: month_end_states, arrears_roll_rates
WITH RECURSIVE states AS (
    SELECT unnest(['current', 'behind_1', 'behind_2', 'behind_3', 'closed']) AS loan_state
), chances AS (
    SELECT from_state, to_state,
        sum(loan_count) / sum(sum(loan_count)) OVER (PARTITION BY from_state) AS chance
    FROM arrears_roll_rates
    GROUP BY from_state, to_state
    UNION ALL
    SELECT loan_state, loan_state,
        if(loan_state IN (SELECT from_state FROM arrears_roll_rates), 0, 1)
    FROM states
), projected AS (
    SELECT 0 AS months_ahead, loan_state, count(loan_id)::DOUBLE AS expected_loans
    FROM states
    LEFT JOIN month_end_states ON state = loan_state AND month_end = DATE '2024-12-31'
    GROUP BY loan_state
    UNION ALL
    SELECT months_ahead + 1, to_state, sum(expected_loans * chance)
    FROM projected
    JOIN chances ON from_state = loan_state
    WHERE months_ahead < 12
    GROUP BY months_ahead, to_state
)
SELECT * FROM projected
