"""Account credentials derived from employee records."""
