"""Readers for raw extracts and workbooks, and the stored-table sinks."""
