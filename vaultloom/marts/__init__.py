"""Data marts built on the vault: point-in-time queries, current master records, change feeds and reports."""
