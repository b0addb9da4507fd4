"""Column expressions shared across jobs. They use only built-in Spark functions, with no UDFs."""
