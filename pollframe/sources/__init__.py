"""Readers of the tables and uploaded export files."""
