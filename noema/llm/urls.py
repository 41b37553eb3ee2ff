"""Allow and block rules on URLs, all matched at once by a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANY = np.ones(256, bool)
IN_HOST = ANY.copy()
IN_HOST[ord("/")] = False


class GlobAutomaton:
    """Shift-And masks of many glob patterns, packed into as many 64-bit words as they need.

    In a pattern ``*`` stands for any bytes but ``/`` and ``**`` for any bytes at all. Bit ``i``
    of a pattern's stretch is on when its first ``i`` symbols match the text read so far. A byte
    moves all states of all patterns by one shift and one mask; the bits before a star also stay
    where they are.
    """

    def __init__(self, patterns: list[str]):
        step, stay, start, last = [], [], [], []
        for pattern in patterns:
            start.append(len(step))
            step.append(np.zeros(256, bool))
            stay.append(np.zeros(256, bool))
            data, i = pattern.encode(), 0
            while i < len(data):
                if data[i] == ord("*"):
                    wide = data[i : i + 2] == b"**"
                    stay[-1] = stay[-1] | (ANY if wide else IN_HOST)
                    i += 1 + wide
                    continue
                step.append(np.arange(256) == data[i])
                stay.append(np.zeros(256, bool))
                i += 1
            last.append(len(step) - 1)
        self.words = max(1, -(-len(step) // 64))
        self.step, self.stay = self._masks(step), self._masks(stay)
        self.start = self._bits(start)
        self.last = np.array(last, np.int64)

    def _masks(self, rows: list[np.ndarray]) -> np.ndarray:
        table = np.zeros((256, self.words * 64), np.uint8)
        for i, row in enumerate(rows):
            table[:, i] = row
        return np.packbits(table, axis=1, bitorder="little").view(np.uint64)

    def _bits(self, at: list[int]) -> np.ndarray:
        row = np.zeros(self.words * 64, np.uint8)
        row[at] = 1
        return np.packbits(row, bitorder="little").view(np.uint64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """A table of texts by patterns: which patterns match which whole texts."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        first = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        for i in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-lengths[order], -i, side="left"))  # longer than i
            now, symbol = state[:live], data[first[:live] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[symbol]) | (now & self.stay[symbol])
        out = np.empty((len(texts), len(self.last)), bool)
        bit = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1)
        out[order] = bit.astype(bool)
        return out


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    ``rules`` are pairs like ``("block", "example.com/de/")``: a host, then the beginning of a
    path. A rule fits its host and all subdomains; the longest fitting rule decides, the first
    of equally long ones, and ``default`` where none fits. The host is what follows the first
    ``://``, in lower case, up to a slash, question mark or hash; the path follows it up to a
    question mark or hash. A null URL or one without ``://`` has an empty host and path. Each
    row is judged by itself, so repeated rows and null ids get their own verdicts. Other columns
    are left out.
    """
    # The dot before the host lets one pattern fit a host and its subdomains.
    automaton = GlobAutomaton([f"*.{where}**" for _, where in rules])
    length = np.array([len(where) for _, where in rules], np.int64)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            fits = automaton.match([f".{h}{p}".encode() for h, p in zip(hosts, paths)])
            best = np.where(fits, length, -1).argmax(axis=1)
            won = [rules[b] if f else (default, None) for b, f in zip(best, fits.any(axis=1))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "host", "path")),
                 pa.array([w for _, w in won], pa.string()), pa.array([v for v, _ in won], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.translate(F.regexp_extract("after", r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select("page_id", after.alias("after")).select(
        "page_id", F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("after", r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"),
    )
    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
