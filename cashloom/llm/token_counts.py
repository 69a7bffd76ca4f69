"""Counts the tokens of whole texts without producing their ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cashloom.llm.tables import record_batch, slices, text_session, utf8
from cashloom.llm.tokens import tokenizer_path, word_tokenizer

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Tokens of each text: (doc_id, n_bytes, n_tokens, over_limit), one row per input row.

    For each block of texts the distinct pre-tokens are counted once, the counts are joined
    to the pre-tokens of every text and summed; nothing is shuffled.  ``tokenizer`` is the
    path of a vocabulary that ``WordTokenizer`` reads.  A null text counts as empty: 0 bytes,
    0 tokens.  Null and repeated ids are kept as they come; other columns are left out.
    """
    path = tokenizer or tokenizer_path()
    text_session(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_tokenizer(path)
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            totals = [known.count(data, ends[a : b + 1]) for a, b in slices(ends)]
            totals = np.concatenate(totals) if totals else np.zeros(0, np.int64)
            yield record_batch(schema, batch.column("doc_id"), np.diff(ends), totals, totals > limit)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())])
    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
