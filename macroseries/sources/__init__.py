"""Table readers and parsers of landed provider replies."""
