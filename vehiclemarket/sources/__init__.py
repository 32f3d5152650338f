"""Readers and writers at the edges: table folders, CSV dumps, catalog tables and serving stores."""
