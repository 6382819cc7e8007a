"""Structured Streaming jobs that keep reports current as transaction lines arrive."""
