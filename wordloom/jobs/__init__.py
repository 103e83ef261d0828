"""Batch jobs that connect operators to warehouse tables, output folders and quarantine tables.

A job returns a :class:`~wordloom.jobs.intake.JobReport` on success and raises on failure.
"""
