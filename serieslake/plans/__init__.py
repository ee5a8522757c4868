"""The lake's datasets, layer by layer, as functions of DataFrames."""
