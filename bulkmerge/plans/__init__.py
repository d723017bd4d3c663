"""Composite jobs: sequential imports, direct edits, notifications and reports."""
