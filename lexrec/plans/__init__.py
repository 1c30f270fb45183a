"""Composite jobs built from the operators; each ``(spark, folder)`` function is one job."""
