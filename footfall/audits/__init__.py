"""Data quality audits: load statistics, profiling, validation failures and reconciliation of published metrics."""
