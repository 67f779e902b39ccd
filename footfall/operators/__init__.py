"""DataFrame-to-DataFrame operators of the visit service. Each works on batch input; those
marked in their docstring also run unchanged on streaming DataFrames."""
