"""Composite dataflows: the RAW and FINAL layers, loads, reports and history."""
