"""Batch jobs and their DataFrame transformations, organized by subject area."""
