"""Readers: estate tables, delivery files on a share, JDBC and catalog tables."""
