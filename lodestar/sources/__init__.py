"""Readers for the three inputs: project exports, the sale history and listing messages."""
