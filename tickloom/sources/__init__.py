"""Readers and writers: landing tables, CSV panels, experiment folders and updatable stores."""
