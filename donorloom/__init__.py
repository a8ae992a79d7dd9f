"""donorloom: fundraising reporting tables as Spark DataFrame operators.

Raw gift records, the mailing plan (source codes), budgets and response
curves go in; cleaned gifts, the gift fact, the donor dimension, the
source-code dimension, budget rows, data-quality results and freshness marks
come out.  Every operator is a pure function from DataFrames to DataFrames;
only the sinks in :mod:`donorloom.sources.tables` and the plans in
:mod:`donorloom.plans.pipeline` run Spark jobs.
"""

__version__ = "0.1.0"
