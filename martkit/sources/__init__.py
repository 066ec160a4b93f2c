"""Readers, writers and catalog helpers: the edges where data enters and leaves a job."""
