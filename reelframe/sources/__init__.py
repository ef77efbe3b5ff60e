"""Readers for the raw inputs and writers for built tables."""
