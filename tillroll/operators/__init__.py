"""Analytics operators, implemented as functions over DataFrames."""
