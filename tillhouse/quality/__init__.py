"""Data quality gates that stop a run, and reports for diagnosing data issues."""
