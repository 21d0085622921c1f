"""Data modeling patterns implemented as table-agnostic DataFrame transformations."""
