"""Named jobs that read a folder of release tables and return result DataFrames."""
