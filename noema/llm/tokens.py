"""Token counts of whole texts under a given tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from noema.llm.arrow import with_results

# A single space between two other characters that aren't white space. Byte-level splitting
# always starts a new piece there, so the parts of a text have as many tokens as the whole.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_SPACES = re.compile(r"\s\s")
# Bytes given to the tokenizer at once, and parts whose counts a task remembers.
BATCH_BYTES = 1_000_000
REMEMBERED = 800_000


def _balanced(parts: list[str], most: int) -> Iterator[list[str]]:
    """Lists of about ``most`` bytes each; a longer part is a list of its own."""
    batch, held = [], 0
    for part in parts:
        if batch and held + len(part) > most:
            yield batch
            batch, held = [], 0
        batch.append(part)
        held += len(part)
    if batch:
        yield batch


def token_counter(tokenizer_json: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens, for a byte-level BPE description.

    No tokens are added, cut off or padded; strings of special tokens inside a text count as
    the tokenizer treats them by default.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    known: dict[str, int] = {}  # tokens of a space and the part after it

    def count(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED:
            known.clear()
        out = []
        for text in texts:
            # Plain splitting cuts at the same places where no white space stands side by side.
            first, *parts = SAFE_CUT.split(text) if _SPACES.search(text) else text.split(" ")
            for batch in _balanced([p for p in set(parts) if p not in known], BATCH_BYTES):
                encoded = tokenizer.encode_batch_fast([" " + p for p in batch], add_special_tokens=False)
                known.update(zip(batch, map(len, encoded)))
            out.append(len(tokenizer.encode(first, add_special_tokens=False)) + sum(map(known.__getitem__, parts)))
        return out

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every text, in whole.

    ``tokenizer_json`` is the content of a ``tokenizers`` file with byte-level splitting. Null
    and empty texts have no bytes and no tokens. Every row gives one row, whether or not its
    doc_id is null or repeated; other columns are left out.
    """

    def work() -> Callable[[list[bytes]], list]:
        count = token_counter(tokenizer_json)

        def per_batch(texts: list[bytes]) -> list:
            counts = count([t.decode() for t in texts])
            return [pa.array([len(t) for t in texts], pa.int64()), pa.array(counts, pa.int64())]

        return per_batch

    return with_results(docs, ["doc_id"], "n_bytes long, n_tokens long", work).select("row.doc_id", "n_bytes", "n_tokens")
