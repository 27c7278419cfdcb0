"""Read-only analyses: DataFrame transformations that do not modify any table."""
