"""Reusable DataFrame patterns that keep jobs balanced and recoverable on a cluster."""
