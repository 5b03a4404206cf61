"""Ready-made queries: each takes a session and the folder of the input tables, and returns a DataFrame.

A query that stores something takes an ``output_dir``, and without one writes to a new folder in the
shared checkpoint folder. The ``.sql`` file beside a query states its result again, for the tests.
"""
