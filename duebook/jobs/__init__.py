"""Batch jobs. Each reads its inputs, runs operators and publishes its outputs."""
