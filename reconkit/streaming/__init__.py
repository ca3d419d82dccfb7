"""Streaming jobs that incrementally update stored tables as input files arrive.

Late data is always accepted, so there are no watermarks: results do not depend on arrival order or
micro-batch boundaries. Each job resumes from the checkpoint in its ``output_dir``. By default it
processes all available files and returns its table; if ``poll_seconds`` is set, it runs
continuously.
"""
