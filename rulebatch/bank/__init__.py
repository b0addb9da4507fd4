"""Bank jobs: loyalty points, the loan portfolio and its repayment schedule."""
