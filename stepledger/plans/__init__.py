"""Batch jobs that compose operators and write their results to an output directory.

Every job is safe to rerun after an interruption, and returns its main table as written.
"""
