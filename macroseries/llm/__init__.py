"""Operators that prepare training text for language models.

Each module holds one operator that takes and returns DataFrames. ``queries``
applies them to a folder of tables. Nothing else in the library imports this
package.
"""
