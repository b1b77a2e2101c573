"""Readers and writers for event files, catalogues, JSON dumps and mutable tables."""
