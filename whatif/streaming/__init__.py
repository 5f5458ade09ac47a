"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, updates its tables under ``out``
and returns their current contents. Checkpoints are also stored under ``out``, so a restarted job
resumes where it stopped, even after a crash. No job sets a watermark: late data is never dropped.
Use ``TriggerConfig`` to limit the micro-batch size or to keep a job running.
"""
