"""Accounts-payable and e-invoicing analytics on PySpark."""

__version__ = "0.1.0"
