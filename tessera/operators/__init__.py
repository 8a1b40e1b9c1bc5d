"""Reusable operators: column profiles, global ranking, the ledger fold and input spreading."""
