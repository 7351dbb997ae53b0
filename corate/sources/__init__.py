"""Readers and writers for ratings CSV text, result files and stored tables."""
