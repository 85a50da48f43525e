"""Tests for the corpus operators. All texts, addresses and numbers are synthetic."""
