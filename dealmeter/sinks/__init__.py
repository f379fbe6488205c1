"""Durable tables the jobs write: snapshot tables and an append-only outbox."""
