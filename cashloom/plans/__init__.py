"""Composed jobs: the ledger plan, the batch build and one function per query."""
