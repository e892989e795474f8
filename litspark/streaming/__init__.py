"""Structured Streaming jobs: tables kept current while logs arrive.

Each job reads a log as a stream and keeps what it needs of earlier rows in its
checkpoint or its table.  Records and outcomes are merged into a keyed table;
texts are appended through the exactly-once file sink.  Restarting with the same
folders resumes from the last committed batch; a replayed batch changes nothing.
"""
