"""Data quality checks: rules, profiling and audits."""
