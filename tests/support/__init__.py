"""Test data generators, pure-Python reference implementations and assertion helpers."""
