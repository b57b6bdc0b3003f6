"""Readers for stored tables, archives, log files, registry extracts and portal pages."""
