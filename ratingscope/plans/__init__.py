"""Report queries composed from the operators.

Each function takes DataFrames and parameters and returns a lazy DataFrame;
nothing runs until a caller writes or collects the result.
"""
