"""tessera: a Spark-native medallion warehouse for CRM and ERP sales extracts.

Raw extracts land in bronze, are cleansed into silver and modelled into a gold
star schema (customer and product dimensions, a sales fact). Every step is a
DataFrame transformation built from Spark's own expressions, so the work is
planned by Catalyst and spread over the cluster.

Sub-packages:

* ``functions``  Column builders: trimming, code decoding, date parsing,
  amount repair, CSV field parsing.
* ``operators``  Generic DataFrame operators: latest-row selection, effective
  dating, gap-free surrogate keys, lookups, quality checks, connected
  components, point-in-time joins.
* ``sources``    Declared-schema table reads, landing of raw CSV lines, and the
  versioned warehouse writer.
* ``plans``      The warehouse jobs: silver cleansing, gold modelling, quality
  checks, reports and the full refresh.
* ``streaming``  Structured Streaming jobs over landed extract files.
"""

from tessera.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
