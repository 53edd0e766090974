"""Streaming jobs with the same interface as the batch jobs in ``panelcast.plans``.

A run processes all available input, then stops and returns the table it maintains. Rerunning with the same
``output`` resumes from the checkpoint. No job uses a watermark: corrections can arrive years late, so late rows
are never dropped.
"""
