"""Business logic, with one package per domain.

In each package, ``jobs`` holds the entry points, which take a session and paths. The other modules
take and return DataFrames and tables.
"""
