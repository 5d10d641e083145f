"""Readers for tables, workbooks and CSV files, and writers for tables and exports."""
