"""Accounts and their contacts: registration, the audit trail and the right to be forgotten."""
