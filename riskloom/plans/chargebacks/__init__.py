"""Chargeback analytics: costs, reasons and dispute outcomes."""
