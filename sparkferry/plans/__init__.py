"""Complete batch jobs over named tables, each a function of DataFrames plus a (spark, folder) wrapper."""
