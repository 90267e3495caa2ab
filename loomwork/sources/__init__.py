"""Readers for the raw inputs and writers for the file formats the jobs use."""
