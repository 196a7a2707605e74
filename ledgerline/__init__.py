"""ledgerline: batch reporting jobs on Spark.

Three families of jobs share one set of DataFrame operators:

* marketing attribution: split each web-shop sale among the channels on the
  buyer's path with the position-based model (first 30%, middle 30%, last 40%);
* custody hold days: expand custody stays into calendar days, remove temporary
  releases and apply the eligibility rules per offense;
* custody rosters: list people now in custody who are held only for a chosen
  set of courts, in chosen facilities.

``ledgerline.functions`` holds ``Column -> Column`` helpers, ``ledgerline.operators``
``DataFrame -> DataFrame`` building blocks, ``ledgerline.sources`` readers and
writers, ``ledgerline.plans`` whole jobs and reports that read a data folder, and
``ledgerline.streaming`` the incremental form of the attribution job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
