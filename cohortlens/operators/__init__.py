"""DataFrame -> DataFrame operators over the physician tables."""
