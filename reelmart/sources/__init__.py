"""Storage I/O for operational tables, persisted results and scratch space."""
