"""Batch jobs that chain operators and persist the results.

Each job takes its input and an ``output`` folder, and returns the ``Run`` holding its tables.
Rerunning a job replaces those tables as a whole; see ``ebbtide.sources.storage.Output``.
"""
