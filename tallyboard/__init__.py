"""tallyboard: subscription and team-activity analytics as Spark DataFrame jobs.

The library lands operational tables of a team work-journal service as raw
text, types them, builds dimension and fact tables (team sizes, first entries,
current subscriptions, plan transitions, manager health), keeps type-2 user
history, runs data-quality checks and answers metric queries.

Layout:

* ``functions``  Column expressions: casts, pricing rules, time grains.
* ``sources``    Raw landing, versioned tables with atomic swaps, ingest, paged reads.
* ``operators``  General DataFrame operators: latest row per key, first-event flag,
                 previous-row lookup, snapshots, checks and the metric engine.
* ``plans``      The concrete models, metrics, checks and builds of this domain.
* ``streaming``  Incremental landing with Structured Streaming.
"""

from tallyboard.session import configure

__all__ = ["configure"]
