"""Structured Streaming jobs over the channel event and transaction feeds."""
