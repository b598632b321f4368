"""Structured Streaming forms of the loads.

Landed files are read as a file stream (declared schema, one file per
micro-batch in modification order) and every micro-batch goes through
``foreachBatch``: its rows are written to their own ``batch_id`` partition
(micro-batch id + 1) with dynamic overwrite, so a micro-batch replayed after
a restart replaces exactly what it wrote before.  The stream checkpoint
records which files each micro-batch took, so no file is skipped or taken
twice across restarts.  No de-duplication spans micro-batches.
"""
