"""Batch jobs: each takes paths, validates its inputs, writes its outputs and reports metrics.

Every job is safe to rerun after an interruption. Invalid rows are quarantined in a table named
after the job's output, with a `_rejected` suffix.
"""
