"""Structured Streaming jobs: continuous enrichment, KPI and alert upkeep,
payment-message merging, CSV export loading and hourly message volumes.

Every job records its progress in a checkpoint folder, writes its outputs
idempotently per micro-batch (a replayed batch overwrites what it wrote the
first time), and reaches the same tables as the batch operators once all
input has arrived.
"""
