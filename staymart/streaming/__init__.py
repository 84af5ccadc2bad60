"""Streaming jobs that update warehouse tables from landing files and the booking change feed."""
