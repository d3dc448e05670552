"""DataFrame-to-DataFrame transformations. None of them reads or writes tables."""
