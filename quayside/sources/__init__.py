"""Readers for broker messages, product snapshots and catalog tables."""
