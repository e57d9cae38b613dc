"""Daily sales metrics for connected shops."""
