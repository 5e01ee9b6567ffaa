"""Readers and writers for the warehouse, the ledger and report files."""
