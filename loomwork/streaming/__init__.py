"""Structured Streaming jobs over the page-view topic and the cell mutation log."""
