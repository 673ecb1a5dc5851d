"""Table sources and sinks with declared schemas."""
