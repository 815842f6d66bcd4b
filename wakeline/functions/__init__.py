"""Column expressions. Each takes columns or column names and is independent of the session's time zone."""
