"""Structured Streaming jobs that update warehouse tables as files arrive.

Bar corrections can arrive weeks late and duplicate trades days apart, so a watermark would drop rows,
and a state store without one would grow unbounded. These jobs keep their state in the tables instead.
Each micro-batch is idempotent, and reads and rewrites only the affected date partitions, so results do
not depend on arrival order, batch boundaries or restarts.

By default, each job processes all available input, stops, and returns its table. If ``every`` is set, it
runs until stopped and polls for new files at that interval. In both modes it resumes from its checkpoint
in the warehouse.
"""
