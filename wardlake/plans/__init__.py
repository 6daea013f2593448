"""Batch jobs that read from and write to storage. These are the entry points for a scheduler.

Stages run sequentially and raise on failure, so a failed stage stops downstream stages. Every
job is safe to rerun after an interruption.
"""
