"""Structured Streaming jobs that update tables incrementally as files arrive in an inbox.

An inbox is a landing directory with a folder of Parquet files for each of dinos, plants and revisions. Each
``start_*`` function returns a running query that stores its tables and checkpoint under ``target``. Unless given
another trigger, the query stops after processing all available files. It resumes from its checkpoint on restart.
The ``read_*`` functions return its tables as of the latest micro-batch.

No watermark is set, because late records must never be dropped. State therefore grows with the number of
keys and should use the RocksDB state store, as sessions from ``build_session`` do.

A data folder can also serve as an inbox. Each ``stream_*`` function runs a job over the available files and returns
the final table. A rerun with the same target reads only new files.
"""
