"""Operators that prepare text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to a folder of tables.
Text kernels run on Arrow batches inside Spark tasks, a few megabytes at a time, so a task's
memory does not grow with its partition."""
