"""Readers: stored tables, ';' registers, postal workbooks and boundary archives."""
