"""Input tables, report sinks, lake extracts and database reads."""
