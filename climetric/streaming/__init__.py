"""Structured Streaming jobs over daily files as they arrive.

Every job writes through a checkpointed sink, so a stopped query resumes
from its last committed batch: file sinks commit each batch once, and the
stateful jobs publish each batch's updated groups into a change log keyed by
batch id, which a replayed batch overwrites rather than duplicates.
"""

__all__ = [
]
