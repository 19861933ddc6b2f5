"""Readers for the web service, its responses, landed files and input tables."""
