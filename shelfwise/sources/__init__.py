"""Readers for every input the jobs use: topic archives, training tables,
model tables and the experiment logs."""
