"""Keep Spark's whole-stage codegen fast on wide plans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def codegen_break(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the data.

    Spark fuses projections and broadcast joins into one Java method. The JVM does not JIT-compile methods over
    8,000 bytes, so they take about twice as long to run. Observing a count splits the method without a shuffle.
    """
    return rows.observe(f"rows-{uuid.uuid4().hex}", count("*"))
