"""Generic DataFrame transformations that work on any flat table."""
