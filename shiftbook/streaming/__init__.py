"""Continuous loads of arriving timesheet rows with Structured Streaming."""
