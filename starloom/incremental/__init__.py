"""Incremental warehouse loads between full rebuilds, and tracking of history that a rebuild discards."""
