"""Connectors that write analytics tables and index documents."""
