"""Staging layer: cleaned views of the input tables, shared by all jobs."""
