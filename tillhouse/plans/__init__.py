"""Batch jobs that orchestrate operators and persist their results."""
