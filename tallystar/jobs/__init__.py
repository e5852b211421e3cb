"""Batch jobs that apply the query plans to stored tables."""
