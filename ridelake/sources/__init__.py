"""Readers: raw tables, bronze snapshots, CSV, object listings and feed replays."""
