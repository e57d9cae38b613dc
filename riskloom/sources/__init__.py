"""Data sources and sinks: landing tables, text files, databases and the warehouse."""
