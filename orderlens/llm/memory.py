"""Memory of Python processes that live on after their work."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def return_unused() -> None:
    """Give memory that Arrow and numpy have freed back to the system.

    Both keep much of it for later.  A driver or a worker process that goes on
    living would hold it while Spark's own steps need the room.  Where the C
    library cannot trim its heap, only Arrow's share goes back.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
