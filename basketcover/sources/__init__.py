"""Readers and decoders for typed tables, invoice text and point text."""
