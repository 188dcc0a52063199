"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.llm import arrow_text, tokens
from rotolake.llm.workers import map_batches


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's text.

    ``tokenizer`` is the content of a tokenizer file; tasks get it with their
    code, so workers need no file.  Only lengths return from Python.  Rows are
    encoded in batches of about equal bytes, and texts are split at spaces
    where the tokenizer allows it.  A null text counts as empty; repeated rows
    each give a row; other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        for batch in batches:
            for part in arrow_text.row_slices(batch, 1):
                texts = part.column(1)
                lengths = [len(ids) // 4 for ids in encoder.encode(t or "" for t in texts.to_pylist())]
                sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(lengths, pa.int64())],
                                                 ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_column)
