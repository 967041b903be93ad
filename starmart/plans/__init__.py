"""Batch jobs and reports for the connection warehouse."""
