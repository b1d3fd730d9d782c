"""Readers and writers: landing folders, CSV, JSON reports and stored tables."""
