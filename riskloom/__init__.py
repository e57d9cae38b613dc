"""Spark jobs for fraud, chargebacks, funnels and warehouse maintenance on a payments platform."""

__version__ = "0.1.0"
