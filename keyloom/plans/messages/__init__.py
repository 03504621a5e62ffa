"""Sentiment and topic analysis on a stream of short public messages."""
