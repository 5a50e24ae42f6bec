"""ledgerline: payment-data jobs expressed as Spark DataFrame plans.

Three families of jobs live here:

* the category report over users and transactions (``plans.report_jobs``),
* the rolling per-user transaction count used as a model feature
  (``plans.feature_jobs``),
* compaction of a type-2 agreement history (``plans.history_jobs``),

plus the CSV ingestion and data-quality layer that feeds them
(``plans.ingest_jobs``) and incremental versions built on Structured
Streaming (``streaming``).
"""

from ledgerline.errors import DataQualityError

__all__ = ["DataQualityError"]
