"""Batch jobs that write tables and are safe to rerun after an interruption. ``catalog`` runs them on a data folder."""
