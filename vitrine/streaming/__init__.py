"""Structured Streaming jobs that apply export files as they arrive.

Each job reads a folder of export files with the file source (new files are picked up in order of
arrival; ``maxFilesPerTrigger`` bounds a micro-batch) and writes with ``foreachBatch``. A batch
replayed after a failure rewrites exactly its own output, and a stream that starts with a new
checkpoint keeps what earlier ones applied; the checkpoint folder records which batches are committed, so a
restart resumes after the last one.
"""
