"""Destinations for any DataFrame: files, tables, Arrow, partitions, appends and merges."""
