"""Readers and writers: typed tables, raw CSV exports as numbered lines, sinks."""
