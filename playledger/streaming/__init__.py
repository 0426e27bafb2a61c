"""Streaming jobs. Each takes ``(spark, data_dir, out_dir)`` and returns the table it maintains.

By default a job processes all available input and stops; the next run with the same ``out_dir``
resumes from the checkpoint. Set ``spark.playledger.trigger_seconds`` to run until stopped.
No job uses a watermark, because events can arrive days late and must not be dropped.
"""
