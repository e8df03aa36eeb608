"""Maintain warehouse tables without redundant processing, and track the cost of doing so."""

__version__ = "0.1.0"
