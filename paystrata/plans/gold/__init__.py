"""Reporting tables and reports on top of silver."""
