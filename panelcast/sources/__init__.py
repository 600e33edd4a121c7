"""Readers and writers: typed table scans, CSV, the current-version table, exports."""
