"""Storage layer: input tables, logs, offset stores and result tables."""
