"""Readers and writers: input tables, crossing text, versioned tables, JDBC, text export."""
