"""Ready-made queries and whole jobs over a folder of raw tables."""
