"""Readers of delivered tables and text files, and the run workspace."""
