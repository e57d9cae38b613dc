"""Load existing tables into the warehouse."""
