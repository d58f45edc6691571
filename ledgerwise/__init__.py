"""Standardize billing exports from many practice-management systems and
reconcile their monthly totals with a ledger, as Spark DataFrame jobs.

The package is organised as:

* ``ledgerwise.spec`` - the declarative spec (systems and header maps) as DataFrames.
* ``ledgerwise.sources`` - the export tree, file versions, decoded cells and the ledger.
* ``ledgerwise.functions`` - Column -> Column helpers (text, periods, amounts, verdicts).
* ``ledgerwise.operators`` - DataFrame -> DataFrame operators (mapping, summaries,
  reconciliation, checks, reports, clustering, sketches).
* ``ledgerwise.sinks`` - staged and combined outputs, workbooks.
* ``ledgerwise.plans`` - end-to-end jobs that read a table folder and run one report.
* ``ledgerwise.streaming`` - incremental and streaming maintenance of the outputs.
"""

__version__ = "0.1.0"
