"""Readers and writers: warehouse tables, CSV feeds and exports, versioned tables."""
