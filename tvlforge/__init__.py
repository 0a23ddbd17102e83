"""tvlforge: a Spark-native warehouse of daily DeFi snapshots.

Landed feed responses (prices, protocol totals, debt-token holder pages,
pool lists and unspent outputs) are parsed, valued in USD and folded into a
date-partitioned star schema; risk metrics and read-side shapes are computed
from the stored facts.  Every operator is a ``DataFrame -> DataFrame``
function, so Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"
