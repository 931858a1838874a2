"""Declared input schemas, the table catalog and the output writers."""
