"""Reusable DataFrame operators: null-safe joins, key audits, polygon union."""
