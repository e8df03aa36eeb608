"""Model definitions, builds with job labels, data tests and run logging.

There is no scheduler: each job builds its models in the order it needs them.
"""
