"""Audits of keys, nulls and types, and reconciliations between the warehouse models."""
