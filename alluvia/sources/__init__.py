"""Data sources and sinks, all with explicit schemas."""
