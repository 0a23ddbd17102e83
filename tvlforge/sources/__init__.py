"""Readers of the input tables and parsers of landed feed responses."""
