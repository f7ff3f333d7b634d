"""Streaming jobs that incrementally update a table as files arrive.

Reports can arrive arbitrarily late, so a watermark could never evict anything from a state store. The jobs persist
their state in Parquet instead, one folder per micro-batch. A batch only reads state written by earlier batches, so
replaying it after an interruption is idempotent.
"""
