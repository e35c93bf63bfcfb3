"""Structured Streaming jobs that incrementally update tables and reports as files arrive.

Each job is a class constructed with an output directory. ``start`` takes the input directories and
returns the running query, resuming from the checkpoint if the output directory was used before.
``store``, where defined, is the ``foreachBatch`` handler. ``result`` reads the job's current table.
"""
