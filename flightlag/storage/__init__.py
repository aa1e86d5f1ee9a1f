"""Storage for job outputs. Data written by previous runs is never overwritten or deleted."""
