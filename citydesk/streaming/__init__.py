"""Structured Streaming jobs over folders where extract files arrive.

Every job keeps its progress in a checkpoint folder and writes through an
idempotent sink: a micro-batch replayed after a failure rewrites the same
parts instead of adding rows, so restarting at any point gives the same
final tables.
"""
