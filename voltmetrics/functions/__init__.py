"""Column builders: text cleaning, calendar attributes, durations, power and outage time."""
