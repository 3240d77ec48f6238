"""Composite reports built from the operators, and the daily run that writes them."""
