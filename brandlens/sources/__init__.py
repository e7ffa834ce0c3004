"""Readers for the raw inputs: topic dumps and streams, spreadsheets, the store, the registry."""
