"""Structured Streaming versions of the import, notification, feed and edit jobs."""
