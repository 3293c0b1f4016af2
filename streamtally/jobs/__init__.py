"""Batch jobs that apply operators and write the results to logs, offset stores and tables."""
