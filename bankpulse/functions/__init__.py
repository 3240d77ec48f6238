"""Column expressions: text clean-up, clocks and calendar, rule-driven classifiers."""
