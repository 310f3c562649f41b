"""Readers and writers for the archive, raw dumps, rule tables, exports and stored tables."""
