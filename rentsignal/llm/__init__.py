"""Preparation of language-model training data as Spark jobs.

Each module holds one operator with a general interface; ``queries`` applies
them to a folder of tables. Operators take the names of the columns they read,
select those columns first, and so are indifferent to any other column.
"""
