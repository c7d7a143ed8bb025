"""Column expressions used across jobs."""
