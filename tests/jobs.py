"""Find a job of the library by query name."""

from tokenledger.plans import curated, nightly, refresh, reports, storage
from tokenledger.streaming import jobs as stream_jobs

MODULES = [reports, storage, nightly, curated, refresh, stream_jobs]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
