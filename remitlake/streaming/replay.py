"""Backfill a streaming table from historical source data."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from remitlake.sources.reader import Sources
from remitlake.streaming.base import LoadPeriod, StreamJob


def replay(job: StreamJob, sources: Sources, cutoffs: Sequence[date]) -> DataFrame:
    """Stream the source files in place, one load period at a time, and return the job's output table.

    Each period has its own checkpoint, so on restart completed periods are no-ops and the interrupted
    one resumes. Source files added since the previous run are also processed.
    """
    patterns = {feed: sources.pattern(feed) for feed in job.feeds}
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        job.catch_up(patterns, LoadPeriod(start, end))
    return job.store.read(job.table)
