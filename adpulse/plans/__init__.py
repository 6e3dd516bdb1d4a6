"""Ready-to-run jobs: each takes a session and the folder holding the input tables
(``<name>.parquet`` each) plus keyword parameters, and returns its result as a DataFrame.
Jobs that write (reports, quarantine, tables, stream sinks) write under ``out_dir``, or under a
fresh folder in the cluster's shared ``spark.checkpoint.dir`` when none is given."""
