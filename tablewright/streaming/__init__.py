"""Streaming jobs that incrementally update output tables as new input files arrive.

Each call processes all available files and returns the output table. Calling it again with the
same ``out_dir`` resumes from the checkpoint, even after a failure. Rows may arrive arbitrarily
late, so no job uses a watermark, and results are independent of micro-batch boundaries.
"""
