"""Readers, schema conformance, workbook decoding and stored tables."""
