"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and the job
that applies it to a folder of tables.  Shared helpers are in ``common``,
``words`` and ``components``.
"""
