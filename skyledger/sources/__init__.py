"""Readers and writers for source files, the archive, the lake layers and scratch space."""
