"""Generic DataFrame operators that do not depend on a particular table schema.

Most take ``by``, the grouping columns that split the input into independent segments. All are
designed to handle heavily skewed keys.
"""
