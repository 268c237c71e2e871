"""Relational operators: staging, summaries, marts, reports, checks, events and scores."""
