"""Structured Streaming jobs over landed pages and staged loads.

Each job reads its table as a file stream, keeps its state in a checkpoint
folder (so a restart resumes without counting anything twice) and writes
through ``foreachBatch`` into versioned or batch-keyed tables, which makes a
replayed micro-batch overwrite its own output instead of adding to it.
"""
