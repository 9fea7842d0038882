"""Readers and writers for input tables, raw file folders, job outputs and model weights."""
