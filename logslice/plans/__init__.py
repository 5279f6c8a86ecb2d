"""Batch jobs, runs that keep state between runs, and every report over a table folder."""
