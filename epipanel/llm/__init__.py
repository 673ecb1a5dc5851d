"""Operators that turn raw text, page and vector tables into training data.

Each module holds one operator that takes DataFrames and keeps a general
interface; ``queries`` applies them to whole tables.
"""

from epipanel.session import ship_package

# Tasks bring the functions that they need, so workers need no copy of this package.
ship_package()
