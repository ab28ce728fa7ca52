"""Graph operators that take DataFrames or a ``Graph`` and return DataFrames, independent of input and output paths."""
