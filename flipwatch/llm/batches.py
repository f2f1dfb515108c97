"""Running NumPy code over text columns in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from flipwatch.session import ship_package

# Texts handled at once by a worker: at most so many rows or characters.
SLICE_ROWS, SLICE_CHARS = 512, 2_000_000


def slices(ids: list, texts: list[str], max_chars: int = SLICE_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Consecutive runs of rows under both limits; a longer text stands alone."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and (i - start >= SLICE_ROWS or chars + len(text) > max_chars):
            yield ids[start:i], texts[start:i]
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield ids[start:], texts[start:]


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list[str]], dict[str, list]]], schema: str,
              id_column: str = "doc_id", max_chars: int = SLICE_CHARS) -> DataFrame:
    """Apply a function of a list of whole texts to every document.

    ``make()`` runs once per task and returns the function, which gives a dict of
    columns.  ``schema`` names the id and those columns.  A null text is passed as "".
    A list holds ``max_chars`` characters at most, or one longer text.
    """
    ship_package(docs.sparkSession)
    source = docs.select(id_column, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for ids, part in slices(batch.column(0).to_pylist(), texts, max_chars):
                yield pa.RecordBatch.from_pydict({id_column: pa.array(ids, batch.schema.field(0).type),
                                                  **{k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in apply(part).items()}})

    return source.mapInArrow(run, schema)
