"""Readers and writers: raw tables, delivered CSV feed files, versioned table layers."""
