"""Jobs that incrementally update a stored table from a new batch."""
