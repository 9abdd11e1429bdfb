"""Readers and writers for raw exports, CSV, landing files, catalog layers and incrementally loaded tables."""
