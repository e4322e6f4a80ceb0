"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain functions from DataFrame to DataFrame,
followed by the job that applies it to the tables of a folder.

Functions that run in Python workers travel with the tasks, so executors need
the third-party libraries but not this package.
"""

from millstream.session import ship_with_tasks

ship_with_tasks(__name__)
