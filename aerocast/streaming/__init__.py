"""Structured Streaming jobs: landed files in, exactly-once tables out.

Each stream reads the files of one table in a landing folder, runs with
``trigger(availableNow=True)`` so it processes what has landed and stops, and
keeps its offsets in a checkpoint below the job's state folder.  A micro-batch
writes the days or months that it touches to a new folder and is logged only
after the write succeeds, so a replayed batch is skipped and a restart resumes
at the first unapplied batch.
"""
