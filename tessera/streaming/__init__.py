"""Streaming versions of the ledger, daily sentiment and customer features, with checkpointed state."""
