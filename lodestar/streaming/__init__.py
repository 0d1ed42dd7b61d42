"""Structured Streaming jobs over listing messages.

All jobs checkpoint their source progress and state, so a stopped query resumes
where it left off without losing or repeating records.
"""
