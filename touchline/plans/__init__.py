"""Batch jobs: each reads its inputs from storage, composes operators and writes its outputs."""
