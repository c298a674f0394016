"""dimforge: slowly changing dimensions on Spark.

Landing tables are read incrementally, flattened, time-normalised and fingerprinted,
then each record opens a new version, refreshes the current one in place or expires
an old one, and the result is merged into a contract-checked dimension table, in
batch or with Structured Streaming. Client and employee dimensions are two
configurations (:mod:`dimforge.specs`) of the same DataFrame operators.
"""

from dimforge.specs import CLIENTS, EMPLOYEES, DimensionSpec

__all__ = ["CLIENTS", "EMPLOYEES", "DimensionSpec"]
