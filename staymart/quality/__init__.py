"""Data quality: profiles that inform the cleaning rules, lookup dry runs, and audits of stored tables."""
