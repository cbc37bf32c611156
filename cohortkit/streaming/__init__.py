"""Structured Streaming jobs that keep payroll results current as returns arrive."""
