"""Streaming jobs that process new files incrementally.

Each call processes the files added since the previous call and then returns, so a job can be scheduled or run in
a loop. Progress is checkpointed alongside the target table, so a restart neither loses nor duplicates data.
"""
