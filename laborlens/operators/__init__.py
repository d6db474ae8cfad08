"""DataFrame -> DataFrame operators over filing tables."""
