"""Readers and writers: tables, CSV snapshots and topics."""
