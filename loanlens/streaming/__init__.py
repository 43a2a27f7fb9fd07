"""Structured Streaming jobs over the card feed and the monthly performance files.

Both jobs keep their progress (source offsets and operator state) in a checkpoint under
the cluster's shared checkpoint folder, so a stopped or failed run resumes where it left
off, and both write their results idempotently per micro-batch.
"""
