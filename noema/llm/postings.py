"""Positional inverted index of texts: a table that tells where each term stands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noema.llm.arrow import texts_of
from noema.llm.words import WordHashes

# Bytes of text indexed at a time within a task.
CHUNK_BYTES = 4_000_000
# Bits that tell which terms to index, and how many of them one of Spark's bitmaps holds.
SLOTS = 1 << 23
BITMAP = 1 << 15

# Letters and digits, and every character beyond ASCII, make words; A-Z count as a-z.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def terms_of(texts: list[bytes], cache: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts in a row, as hashes of folded words, and each text's number of them."""
    terms = [cache.of(t.translate(_FOLD).split()) for t in texts]
    return np.concatenate([np.empty(0, np.uint64), *terms]), np.array([len(t) for t in terms], np.int64)


def term_lists(docs: DataFrame, key: Column) -> DataFrame:
    """``key, terms``: the terms of each text in order."""
    source = docs.select(key.alias("key"), docs["text"].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in batches:
            terms, sizes = terms_of(texts_of(batch), cache)
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(terms.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists], names=["key", "terms"])

    return source.mapInArrow(run, T.StructType([source.schema["key"], T.StructField("terms", T.ArrayType(T.LongType()))]))


def _wanted(terms: DataFrame) -> np.ndarray:
    """One bit per slot, set where a wanted term falls; a megabyte, however many terms there are."""
    slot = F.col("term").bitwiseAND(F.lit(SLOTS - 1)) + 1
    maps = terms.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    bits = np.zeros((SLOTS // BITMAP, BITMAP // 8), np.uint8)
    for bucket, bitmap in maps.collect():
        bits[bucket - 1] = np.frombuffer(bitmap, np.uint8)
    return bits.reshape(-1)


def postings(docs: DataFrame, key: Column, terms: DataFrame) -> DataFrame:
    """``key, text, place, term``: every place of the wanted ``terms`` in the texts of ``docs``.

    ``text`` numbers the rows of ``docs``. The numbers hold for one run only, so write the result
    before using it. One further row for each text has no ``term``; it carries ``key``, which is
    null elsewhere, and the text's number of words as ``place``. Null texts have no words. Some
    terms that weren't asked for are listed as well, since wanted ones are told by a bitmap.
    """
    source = docs.select(key.alias("key"), docs["text"].cast("string").alias("text"))
    bits = _wanted(terms)
    out = T.StructType([source.schema["key"], *T.StructType.fromDDL("text long, place int, term long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, wanted = WordHashes(), np.unpackbits(bits, bitorder="little").astype(bool)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts, keys = texts_of(batch), batch.column("key")
            held = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(held)) + 1):
                if not len(part):
                    continue
                found, sizes = terms_of(texts[part[0] : part[-1] + 1], cache)
                live = np.flatnonzero(wanted[found & np.uint64(SLOTS - 1)])
                text = np.repeat(np.arange(len(part)), sizes)[live]
                place = live - (np.cumsum(sizes) - sizes)[text]
                numbers = number + np.arange(len(part))
                number += len(part)
                columns = [
                    pa.concat_arrays([keys.slice(part[0], len(part)), pa.nulls(len(live), keys.type)]),
                    pa.array(np.concatenate([numbers, numbers[text]])),
                    pa.array(np.concatenate([sizes, place]).astype(np.int32)),
                    pa.concat_arrays([pa.nulls(len(part), pa.int64()), pa.array(found[live].view(np.int64))]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return source.mapInArrow(run, out)
