"""Readers: tables with declared schemas, landed JSON pages and request envelopes."""
