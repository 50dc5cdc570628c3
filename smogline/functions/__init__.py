"""Column expressions: local calendar, anchors and distribution aggregates."""
