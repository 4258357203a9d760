"""Data sources and sinks: tables, topics, replays and stored results."""
