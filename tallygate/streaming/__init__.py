"""Structured Streaming jobs over a landing folder.

Each call processes the files that arrived since the previous call and then stops, so any scheduler
can run it. After an interruption, Spark replays the unfinished micro-batch, so every job processes
its micro-batches idempotently.

State that grows with the data, such as all IDs ever seen, is kept in warehouse tables rather than
the state store. No watermark could ever expire it, and per-key state would send all rows of a hot
account to one task.
"""
