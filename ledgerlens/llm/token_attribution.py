"""Token counts of document sections.

Each document is encoded once, as a whole, so that the counts of its sections
add up to what a model reads.  Token and section character spans are then
joined as intervals: both are in order, so binary search finds the sections a
token touches.  A token that crosses a boundary is allocated by a named rule:

* ``start``: to the section that holds its first character;
* ``largest``: to the section that holds most of its characters, the earlier one on a tie.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RULES = ("start", "largest")
LONG_RUN = 100_000

#: Lines of a text as sections: each line includes its line break.
LINES = r"transform(regexp_extract_all(text, '[^\\n]*\\n|[^\\n]+', 0), line -> CAST(length(line) AS BIGINT))"


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The byte-level encoding of a rank file, and the number of bytes of each token."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode_text(text: str, encoding, long_run: int = LONG_RUN) -> list[int]:
    """Token ids of a text, as the encoding's own; runs of white space of any length are safe.

    The encoding's pattern engine fails on runs near a million characters.  All of
    a run but its last character is one piece for it, and at the text's end the
    whole run is, so long runs are encoded directly and the rest as usual.
    """
    ids, done = [], 0
    for run in regex.finditer(rf"\p{{White_Space}}{{{long_run},}}", text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def token_spans(text: str, encoding, sizes: np.ndarray) -> np.ndarray:
    """Character positions where the tokens begin, and the text's length at the end.

    A character split over several tokens belongs to the one with its first byte.
    """
    ends = np.cumsum(sizes[encode_text(text, encoding)])
    if len(ends) and ends[-1] != len(text):
        data = np.frombuffer(text.encode(), np.uint8)
        ends = np.cumsum((data & 0xC0) != 0x80)[ends - 1]
    return np.concatenate([[0], ends]).astype(np.int64)


def allocate(tokens: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, from the boundaries of both (each beginning with 0 and ending with the text's length)."""
    begin, end = tokens[:-1], tokens[1:]
    final = len(sections) - 2
    owner = np.clip(np.searchsorted(sections, begin, "right") - 1, 0, final)
    if rule == "largest":
        last = np.clip(np.searchsorted(sections, end, "left") - 1, owner, final)
        most, here = np.zeros(len(begin), np.int64), owner
        for step in range(int((last - owner).max(initial=0)) + 1):
            rival = np.minimum(here + step, last)
            share = np.minimum(end, sections[rival + 1]) - np.maximum(begin, sections[rival])
            owner, most = np.where(share > most, rival, owner), np.maximum(share, most)
    return np.bincount(owner, minlength=final + 1)


def section_token_counts(docs: DataFrame, ranks: str, lengths: str = LINES, rule: str = "start") -> DataFrame:
    """One row per document and section: doc_id, section (from 0), first_char, n_chars and n_tokens.

    ``lengths`` is a SQL expression over ``docs`` for the array of section
    lengths in characters; sections follow one another from the text's start,
    are cut at its end, and what they leave over counts as a last section.
    ``ranks`` is the path of a token rank file on every executor.  Null and
    empty texts have no sections; repeated documents are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; one of {', '.join(RULES)}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, edges, counts = [], [np.zeros((3, 0), np.int64)], []
                for key, text, given in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "lengths")), strict=True):
                    if not text:
                        continue
                    cuts = np.minimum(np.cumsum([0, *(max(0, n or 0) for n in given or [])]), len(text))
                    if cuts[-1] < len(text):
                        cuts = np.append(cuts, len(text))
                    ids += [key] * (len(cuts) - 1)
                    edges.append(np.stack([np.arange(len(cuts) - 1), cuts[:-1], np.diff(cuts)]))
                    counts.append(allocate(token_spans(text, encoding, sizes), cuts, rule))
                section, first, size = np.concatenate(edges, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(section), pa.array(first), pa.array(size),
                     pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], ["doc_id", "section", "first_char", "n_chars", "n_tokens"])

    return docs.selectExpr("doc_id", "text", f"{lengths} AS lengths").mapInArrow(
        run, "doc_id long, section long, first_char long, n_chars long, n_tokens long")
