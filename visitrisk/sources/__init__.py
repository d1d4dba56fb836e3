"""Readers and writers for clinical tables, mapping files, exports and matrices."""
