"""Readers and writers for table folders, CSV, XML, databases and atomically published stores."""
