"""Where the jobs write: versioned tables, cursor state, bulk-action files."""
