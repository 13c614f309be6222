"""Results maintained incrementally with Structured Streaming.

Each function processes the available data and returns; calling it again with the same folder resumes from the
checkpoint. Processing is exactly-once: the checkpoint pins the input of every micro-batch, and table writes are
idempotent per batch. No watermark is set, because corrections must be processed however late they arrive.
"""
