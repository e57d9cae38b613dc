"""Data quality: table expectations and the checks that validate them."""
