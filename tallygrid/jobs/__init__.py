"""Batch jobs that write reports or keep stored tables up to date."""
