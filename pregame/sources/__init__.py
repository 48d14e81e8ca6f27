"""Readers and writers for input tables, dataset files, the response store and incrementally maintained tables."""
