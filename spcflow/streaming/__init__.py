"""Structured Streaming monitor, jobs and launcher."""
