"""Token counts of whole texts, without keeping any token.

An Arrow function encodes texts in batches of about the same number of bytes and returns lengths only.
A long text is split first, so that no batch grows with it. It is split only where the tokenizer
always starts a new chunk by itself, so the counts of its parts add up to the count of the whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.storage import prepare


BATCH_BYTES = 1_000_000
PART_CHARS = 100_000
#: Letters whose class no Unicode version changes, by ranges of common scripts.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ƺΑ-ΡΣ-ωА-яא-תء-غक-हぁ-ゖァ-ヺ一-龥가-힣"
_ENDS = " \n\r\t.,;:!?()\"'"


def safe_boundary(definition: dict) -> re.Pattern[str] | None:
    """Places at which a tokenizer's texts may be split, as a pattern of no width; None if it has none.

    Byte-level tokenizers with the usual rule take a run of letters as one chunk, so a chunk always ends
    between a letter and a space or punctuation mark. Marks inside special tokens don't count.
    """
    splitter = definition.get("pre_tokenizer") or {}
    if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True) or splitter.get("add_prefix_space") or definition.get("normalizer"):
        return None
    special = "".join(t["content"] for t in definition.get("added_tokens") or [])
    ends = "".join(c for c in _ENDS if c not in special)
    return re.compile(f"(?<=[{_LETTERS}])(?=[{re.escape(ends)}])") if ends else None


def split_text(text: str, boundary: re.Pattern[str] | None, most: int = PART_CHARS) -> Iterator[str]:
    """Parts of ``text`` of about ``most`` characters, longer where no boundary follows."""
    start = 0
    while boundary and len(text) - start > most and (found := boundary.search(text, start + most)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def _counter(file: str, model: bytes) -> tuple[Callable[[list[str]], list[int]], re.Pattern[str] | None]:
    """A function from texts to token counts, and where long texts may be split before it."""
    if file.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)], None
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], safe_boundary(json.loads(model))


def count_all(texts: pa.Array, count: Callable[[list[str]], list[int]], boundary: re.Pattern[str] | None, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """Token counts of ``texts``; a null text counts as empty."""
    total = np.zeros(len(texts), np.int64)
    parts: list[str] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        np.add.at(total, owners, count(parts))
        parts.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for part in split_text(text.as_py() or "", boundary):
            n = len(part.encode())
            if parts and size + n > batch_bytes:
                flush()
                size = 0
            parts.append(part)
            owners.append(i)
            size += n
    if parts:
        flush()
    return total


def token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, replacing columns of these names.

    Files ending in ``.json`` are read by the tokenizers library, those in ``.model`` by sentencepiece.
    No begin, end or other special token is added. Special strings inside a text are handled as the
    library does by default. A null or empty text has no tokens.
    """
    prepare(docs.sparkSession)
    with open(tokenizer_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter, boundary = _counter(tokenizer_file, model)
        for texts in batches:
            yield pa.array(count_all(texts, counter, boundary))

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": size, "n_tokens": count(F.col(text))}).withColumn("over_limit", F.col("n_tokens") > limit)
