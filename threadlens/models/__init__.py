"""Learned models: topics, stance, sentiment, related keywords and expected views."""
