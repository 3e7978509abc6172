"""Sinks: the per-workbook invoice table, reports and spreadsheet files."""
