"""Named jobs: analytics, checks and loads over a folder of stored tables."""
