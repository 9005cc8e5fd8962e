"""Readers and writers for the auction extracts and result tables."""
