"""Data quality audits, reconciliation and profiling for staging and the vault."""
