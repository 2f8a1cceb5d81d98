"""Readers and writers for topics, the lake, tables, captures and scratch space."""
