"""Apply user-defined Python functions to columns."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def scalar_udf(
    func: Callable[[Any], Any], return_type: str = "string"
) -> Callable[[Column], Column]:
    """Wrap a pure scalar function as an Arrow UDF.

    The function is called once per distinct value in each Arrow batch. Null inputs return null
    without calling it.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        results = [func(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, arrow_type).take(encoded.indices)

    return F.arrow_udf(apply, return_type)
