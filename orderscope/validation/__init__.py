"""Checks that reconcile reports and marts with their source tables."""
