"""Structured Streaming versions of the study's counting jobs."""
