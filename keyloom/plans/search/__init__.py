"""Term, exact-match and range queries over the music catalogue."""
