"""Readers and writers of the delivered and stored tables."""
