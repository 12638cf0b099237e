"""Models of badge awards, each compared with a simple baseline where one exists."""
