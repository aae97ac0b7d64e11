"""Readers and writers for input tables, certificate logs, landing files and warehouse tables."""
