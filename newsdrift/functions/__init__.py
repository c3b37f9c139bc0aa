"""Row-level and aggregate column expressions that are independent of any table."""
