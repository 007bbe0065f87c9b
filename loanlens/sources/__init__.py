"""Reading the raw bank tables, and writing typed tables, snapshots and CSV."""
