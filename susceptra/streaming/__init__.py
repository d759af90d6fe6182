"""Incremental pickup of study files as they land."""
