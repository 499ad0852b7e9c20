"""Runnable jobs. Each has the signature ``job(spark, input_dir, output_dir=None, **options)`` and returns its result.

A job only reads tables, calls operators and writes their output. Each module has a companion ``_sql``
module with independent DuckDB SQL reference implementations of its jobs, used by the tests.
"""

import inspect
from collections.abc import Callable

from sparkdocs.jobs import (
    discovery,
    loading,
    matching,
    relevance,
    retrieval,
    search,
    streams,
    writing,
)
