"""Usage, cost and quota analytics for AI coding assistants, built on Spark.

The package turns raw assistant session logs and captured quota responses into
clean session, usage and quota tables, loads them incrementally without double
counting, and answers reporting questions (cost by provider, model, session or
day, project rankings, quota history, alerts) as DataFrame jobs.

Layout:

* ``functions`` - column rules shared by the jobs (ids, timestamps, JSON reads).
* ``sources``   - readers for the stored tables and the raw log listing.
* ``operators`` - DataFrame -> DataFrame jobs, one module per subject.
* ``plans``     - end-to-end jobs over a folder of tables, including the loads
  that write the next table state.
* ``streaming`` - Structured Streaming forms of ingest, totals and status.
"""

PROVIDERS = ("claude", "codex", "copilot", "gemini")
