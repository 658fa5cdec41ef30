"""Structured Streaming jobs that ingest files from the pollers' landing folders.

Reports can arrive days late and must still be processed, so none of these jobs uses a watermark. All state
is kept in the target table itself, and each micro-batch writes only its own rows.
"""
