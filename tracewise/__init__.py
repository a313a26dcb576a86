"""tracewise: Spark jobs for analysing an organisation's use of language models.

Every model call is a *trace*, charged to a department and a use case. The
package turns trace tables (batch or streaming) into spend rollups, anomaly
findings, model-evaluation leaderboards and the datasets behind weekly
leadership reports. All operators are plain functions from DataFrames to
DataFrames; the jobs in :mod:`tracewise.plans` read tables, run operators and
write results.
"""

from tracewise.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
