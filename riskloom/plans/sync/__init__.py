"""Warehouse ingestion: incremental loads, backfills and their control logs."""
