"""DataFrame-to-DataFrame building blocks of the sync jobs."""
