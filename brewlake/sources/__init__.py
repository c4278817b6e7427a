"""Readers for the project tables and for landed raw pages."""
