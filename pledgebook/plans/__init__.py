"""Batch jobs that apply operators to a ``Book`` and commit the results to its warehouse."""
