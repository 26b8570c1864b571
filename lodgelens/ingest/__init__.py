"""Land fetched CSV files in the raw directory and read them back as DataFrames."""
