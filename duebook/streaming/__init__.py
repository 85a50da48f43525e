"""Incremental jobs. Each run processes the data that arrived since the last run, then stops."""
