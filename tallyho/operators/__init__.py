"""Reusable relational building blocks: ranking, sliding windows, sessions, running totals."""
