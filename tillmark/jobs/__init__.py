"""Reporting jobs: named exports, recurring runs and the daily summary for the reporting endpoint."""
