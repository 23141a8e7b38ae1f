"""Query plans: each function takes a session and the folder (or ``catalog:<db>``)
holding the sources, and returns the DataFrame of one result table."""
