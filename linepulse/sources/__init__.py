"""Data sources and sinks: exports, the landing zone and the warehouse."""
