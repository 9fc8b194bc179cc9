"""DataFrame -> DataFrame operators over typed lap rows, keyed by race."""
