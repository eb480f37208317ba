"""strata: bronze, silver and gold warehouse loads as composable Spark DataFrame functions.

Transformations in ``strata.functions`` and ``strata.operators`` are lazy and free of side
effects.  Only ``strata.sources.store`` and the loads in ``strata.plans`` write data.
"""

from strata.config import Scd2Columns, DEFAULT_SCD2

__all__ = ["Scd2Columns", "DEFAULT_SCD2"]
