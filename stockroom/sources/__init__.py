"""Readers for the store's tables and its document log."""
