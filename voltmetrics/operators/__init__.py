"""DataFrame-to-DataFrame operators of the outage job."""
