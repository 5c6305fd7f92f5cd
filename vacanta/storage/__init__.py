"""Storage layer: date-partitioned archives, the quarantine and the warehouse table."""
