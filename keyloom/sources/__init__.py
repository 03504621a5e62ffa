"""Data sources and sinks: CSV lines, keyed tables and table stores."""
