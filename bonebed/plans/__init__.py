"""Fossil jobs and reports, composed from the operators.

Each takes a SparkSession and a data directory (see ``fossils.inputs``) and returns a DataFrame. Jobs that write
output also take a ``target``, which defaults to a new directory in the shared scratch space.

Where a result can be expressed in SQL, ``sql/<name>.sql`` is the reference query the function is tested against.
"""
