"""Readers with declared schemas and the ranking text writer."""
