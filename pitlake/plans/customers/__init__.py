"""Customers and orders: history tables built from a CDC feed, and reports on an external database."""
