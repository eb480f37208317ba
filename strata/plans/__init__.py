"""Loads that read, merge and write tables: silver, gold and control-driven runs."""
