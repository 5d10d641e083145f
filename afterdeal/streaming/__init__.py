"""Structured Streaming jobs for ledger postings and incoming workbooks."""
