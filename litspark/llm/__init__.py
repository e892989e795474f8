"""Operators that turn a web-scale text collection into training data.

Each module holds one operator with its own general interface; ``queries`` applies
them to a folder of tables.
"""
