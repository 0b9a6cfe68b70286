"""Column expressions shared by the operators (dates, responses, keys)."""
