"""Token counts of a document's sections, from one encoding of the whole document.

A text is encoded once, as a model would read it, and each token's span is matched with the sections'
spans. Encoding sections apart would give other tokens at their edges and other sums. A token that
crosses an edge counts for the section that holds most of its bytes, the earlier one in a tie; so
the sections' counts add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How text is split before byte pairs are merged, as the vocabulary expects it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of white space too long for the look-ahead in ``SPLIT``, which needs memory for each character.
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def load_ranks(path: str) -> dict[bytes, int]:
    """Byte strings of a .tiktoken vocabulary file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_whole(text: str, encoding: tiktoken.Encoding, spaces: tiktoken.Encoding) -> np.ndarray:
    """The tokens of ``text``, whose long runs of white space are encoded by ``spaces``.

    ``SPLIT`` makes one piece of a run, less its last character if more text follows, so encoding that
    piece apart gives the same tokens.
    """
    parts, at = [], 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at:run.start()]), spaces.encode_to_numpy(text[run.start():end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:])])


def attribute_tokens(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, tokens that cross an edge) of each section; all ends are ascending byte offsets.

    A token that covers several sections goes to the one with the largest part of it.
    """
    starts = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = first.copy()
    for k in np.flatnonzero(first != last):
        edges = np.concatenate(([starts[k]], section_ends[first[k]:last[k]], [token_ends[k]]))
        owner[k] += int(np.argmax(np.diff(edges)))
    n = len(section_ends)
    return np.bincount(owner, minlength=n), np.bincount(owner[first != last], minlength=n)


def section_tokens(docs: DataFrame, ranks: dict[bytes, int], separator: str = "\n") -> DataFrame:
    """One row per section of each row of ``docs`` (doc_id, text): doc_id, section (from 0),
    first_char, n_chars, n_tokens, n_crossing (those of n_tokens that cross an edge).

    A section ends with its ``separator``, one ASCII character; the last one may lack it. A null or
    empty text is one section without tokens. Repeated rows each get their sections.
    """
    mark = ord(separator)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, spaces = (tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens={})
                            for split in (SPLIT, r"\s+"))
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        for batch in batches:
            rows, columns = [], []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                ends = np.flatnonzero(data == mark) + 1
                if not len(ends) or ends[-1] < len(data):
                    ends = np.append(ends, len(data))
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[ends]
                first = np.concatenate(([0], chars[:-1]))
                token_ends = np.cumsum(lengths[encode_whole(text, encoding, spaces)])
                rows.append(np.full(len(ends), i))
                columns.append((np.arange(len(ends)), first, chars - first,
                                *attribute_tokens(token_ends, ends)))
            if rows:
                values = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*columns)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.concatenate(rows))), *values],
                    names=["doc_id", "section", "first_char", "n_chars", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, section long, first_char long, n_chars long, n_tokens long, n_crossing long")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the lines of all documents. ``vocabulary`` is a .tiktoken file; by default
    the 50k byte-level one in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return section_tokens(spark.read.parquet(f"{folder}/documents.parquet"), load_ranks(path))
