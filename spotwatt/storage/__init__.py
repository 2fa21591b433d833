"""Versioned output storage. Each write creates a version and publishes it last; stored data is never deleted."""
