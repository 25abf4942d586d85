"""Readers for stored tables, scan exports, rule files, saved pages and scanner responses."""
