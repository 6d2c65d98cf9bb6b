"""Data sources and sinks: the topic, provider dumps and versioned tables."""
