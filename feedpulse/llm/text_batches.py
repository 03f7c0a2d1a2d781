"""Run a Python function over whole texts, batch by batch."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def map_texts(docs: DataFrame, judge: Callable[[list[str | None]], list[tuple]], results: T.StructType,
              keep: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """``row`` (the kept input columns) and one column per result field.

    ``judge`` gets a list of texts and returns one tuple of results for each.
    ``keep`` defaults to all columns; as they stay inside ``row``, their names
    cannot clash with the results.
    """
    packed = docs.select(F.struct(*[docs[c] for c in (docs.columns if keep is None else keep)]).alias("row"),
                         docs[text].cast("string").alias("text"))
    names = ["row", *results.names]
    kinds = [to_arrow_type(field.dataType) for field in results]

    def run(batches):
        for batch in batches:
            judged = judge(batch.column(1).to_pylist())
            columns = zip(*judged, strict=True) if judged else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True))], names)

    return packed.mapInArrow(run, T.StructType([packed.schema["row"], *results.fields]))
